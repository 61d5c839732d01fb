WITH texts AS (
    SELECT
        file_id,
        line_no,
        nullif(value_of['Rndrng_NPI'], '') AS rndrng_npi,
        nullif(value_of['Rndrng_Prvdr_Last_Org_Name'], '') AS rndrng_prvdr_last_org_name,
        nullif(value_of['Rndrng_Prvdr_First_Name'], '') AS rndrng_prvdr_first_name,
        nullif(value_of['Rndrng_Prvdr_MI'], '') AS rndrng_prvdr_mi,
        nullif(value_of['Rndrng_Prvdr_Crdntls'], '') AS rndrng_prvdr_crdntls,
        nullif(value_of['Rndrng_Prvdr_Ent_Cd'], '') AS rndrng_prvdr_ent_cd,
        nullif(value_of['Rndrng_Prvdr_St1'], '') AS rndrng_prvdr_st1,
        nullif(value_of['Rndrng_Prvdr_St2'], '') AS rndrng_prvdr_st2,
        nullif(value_of['Rndrng_Prvdr_City'], '') AS rndrng_prvdr_city,
        nullif(value_of['Rndrng_Prvdr_State_Abrvtn'], '') AS rndrng_prvdr_state_abrvtn,
        nullif(value_of['Rndrng_Prvdr_State_FIPS'], '') AS rndrng_prvdr_state_fips,
        nullif(value_of['Rndrng_Prvdr_Zip5'], '') AS rndrng_prvdr_zip5,
        nullif(value_of['Rndrng_Prvdr_RUCA'], '') AS rndrng_prvdr_ruca,
        nullif(value_of['Rndrng_Prvdr_RUCA_Desc'], '') AS rndrng_prvdr_ruca_desc,
        nullif(value_of['Rndrng_Prvdr_Cntry'], '') AS rndrng_prvdr_cntry,
        nullif(value_of['Rndrng_Prvdr_Type'], '') AS rndrng_prvdr_type,
        nullif(value_of['Rndrng_Prvdr_Mdcr_Prtcptg_Ind'], '') AS rndrng_prvdr_mdcr_prtcptg_ind,
        nullif(value_of['HCPCS_Cd'], '') AS hcpcs_cd,
        nullif(value_of['HCPCS_Desc'], '') AS hcpcs_desc,
        nullif(value_of['HCPCS_Drug_Ind'], '') AS hcpcs_drug_ind,
        nullif(value_of['Place_Of_Srvc'], '') AS place_of_srvc,
        nullif(value_of['Tot_Benes'], '') AS tot_benes,
        nullif(value_of['Tot_Srvcs'], '') AS tot_srvcs,
        nullif(value_of['Tot_Bene_Day_Srvcs'], '') AS tot_bene_day_srvcs,
        nullif(value_of['Avg_Sbmtd_Chrg'], '') AS avg_sbmtd_chrg,
        nullif(value_of['Avg_Mdcr_Alowd_Amt'], '') AS avg_mdcr_alowd_amt,
        nullif(value_of['Avg_Mdcr_Pymt_Amt'], '') AS avg_mdcr_pymt_amt,
        nullif(value_of['Avg_Mdcr_Stdzd_Amt'], '') AS avg_mdcr_stdzd_amt
    FROM (SELECT *, map(names, fields) AS value_of FROM csv_data WHERE len(fields) = len(names))
)
SELECT * EXCLUDE (whole, fraction) REPLACE (
    nullif(regexp_extract(rndrng_npi, whole), '')::BIGINT AS rndrng_npi,
    nullif(regexp_extract(rndrng_prvdr_ruca, fraction), '')::DOUBLE AS rndrng_prvdr_ruca,
    nullif(regexp_extract(tot_benes, whole), '')::BIGINT AS tot_benes,
    nullif(regexp_extract(tot_srvcs, fraction), '')::DOUBLE AS tot_srvcs,
    nullif(regexp_extract(tot_bene_day_srvcs, whole), '')::BIGINT AS tot_bene_day_srvcs,
    nullif(regexp_extract(avg_sbmtd_chrg, fraction), '')::DOUBLE AS avg_sbmtd_chrg,
    nullif(regexp_extract(avg_mdcr_alowd_amt, fraction), '')::DOUBLE AS avg_mdcr_alowd_amt,
    nullif(regexp_extract(avg_mdcr_pymt_amt, fraction), '')::DOUBLE AS avg_mdcr_pymt_amt,
    nullif(regexp_extract(avg_mdcr_stdzd_amt, fraction), '')::DOUBLE AS avg_mdcr_stdzd_amt
)
FROM (SELECT *, '^-?[0-9]{1,18}$' AS whole, '^-?[0-9]{1,18}(\.[0-9]+)?$' AS fraction FROM texts)
