-- Definitions that the statements share. Going through VARCHAR rounds a double's shortest decimal
-- form, and turns a decimal into the nearest double.
WITH any_rows AS NOT MATERIALIZED (
    SELECT
        revision_id,
        published_at,
        received_at,
        rndrng_npi AS provider_id,
        rndrng_prvdr_last_org_name AS provider_name,
        coalesce(rndrng_prvdr_first_name, 'Unknown') AS first_name,
        coalesce(rndrng_prvdr_crdntls, 'Unknown') AS credentials,
        rndrng_prvdr_ent_cd AS entity_code,
        rndrng_prvdr_st1 AS address,
        rndrng_prvdr_city AS city,
        rndrng_prvdr_state_abrvtn AS state,
        rndrng_prvdr_type AS provider_type,
        hcpcs_cd AS hcpcs_code,
        hcpcs_desc AS hcpcs_desc,
        hcpcs_drug_ind AS drug_indicator,
        place_of_srvc AS place_of_service,
        tot_benes AS total_beneficiaries,
        tot_srvcs AS total_services,
        tot_bene_day_srvcs AS total_bene_day_services,
        avg_sbmtd_chrg AS avg_submitted_charge,
        avg_mdcr_alowd_amt AS avg_medicare_allowed,
        avg_mdcr_pymt_amt AS avg_medicare_payment,
        avg_mdcr_stdzd_amt AS avg_standardized_amount,
        round((tot_srvcs * avg_sbmtd_chrg)::VARCHAR::DECIMAL(38, 20), 2) AS charged,
        round((tot_srvcs * avg_mdcr_pymt_amt)::VARCHAR::DECIMAL(38, 20), 2) AS paid,
        avg_mdcr_pymt_amt / if(avg_sbmtd_chrg = 0, 1, avg_sbmtd_chrg) AS exact_ratio,
        round(exact_ratio::VARCHAR::DECIMAL(38, 22), 4) AS ratio,
        charged::VARCHAR::DOUBLE AS total_submitted_charge,
        paid::VARCHAR::DOUBLE AS total_medicare_payment,
        ratio::VARCHAR::DOUBLE AS payment_ratio,
        rndrng_prvdr_type AS provider_type_col,
        rndrng_prvdr_state_abrvtn AS state_col,
        coalesce(avg_sbmtd_chrg > 0 AND tot_srvcs > 0 AND tot_benes >= 11, false) AS is_valid
    FROM (FROM raw_claims UNION ALL BY NAME SELECT DISTINCT * FROM claim_revisions)
),
extract_rows AS (FROM any_rows WHERE revision_id IS NULL),
claims AS (FROM extract_rows WHERE is_valid),
wide_claims AS (
    SELECT * EXCLUDE (
        revision_id, published_at, received_at, charged, paid, exact_ratio, ratio, is_valid
    )
    FROM claims
),
providers AS (
    SELECT
        provider_id, provider_name, first_name, credentials, entity_code, address, city, state,
        provider_type
    FROM claims
    QUALIFY row_number() OVER (
        PARTITION BY provider_id
        ORDER BY
            provider_name NULLS FIRST, first_name, credentials, entity_code NULLS FIRST,
            address NULLS FIRST, city NULLS FIRST, state NULLS FIRST, provider_type NULLS FIRST
    ) = 1
),
codes AS (
    SELECT hcpcs_code, hcpcs_desc, drug_indicator, place_of_service
    FROM claims
    QUALIFY row_number() OVER (
        PARTITION BY hcpcs_code
        ORDER BY hcpcs_desc NULLS FIRST, drug_indicator NULLS FIRST, place_of_service NULLS FIRST
    ) = 1
),
provider_claims AS (
    SELECT claims.* EXCLUDE (provider_name, state, provider_type),
        providers.provider_name, providers.state, providers.provider_type
    FROM claims JOIN providers USING (provider_id)
),
revisions AS (
    SELECT *, make_timestamp(epoch_us(published_at)) AS published_utc
    FROM any_rows
    WHERE revision_id IS NOT NULL
),
keyed_revisions AS (
    FROM revisions
    WHERE provider_id IS NOT NULL AND hcpcs_code IS NOT NULL AND place_of_service IS NOT NULL
),
latest_revisions AS (
    FROM keyed_revisions
    QUALIFY row_number() OVER (
        PARTITION BY provider_id, hcpcs_code, place_of_service
        ORDER BY published_at DESC, revision_id DESC
    ) = 1
),
revised_claims AS (
    FROM claims ANTI JOIN latest_revisions USING (provider_id, hcpcs_code, place_of_service)
    UNION ALL BY NAME
    FROM latest_revisions WHERE is_valid
),
examples AS (
    SELECT
        *,
        total_services AS x,
        total_beneficiaries::DOUBLE AS y,
        avg_submitted_charge AS z,
        avg_medicare_payment AS label,
        md5(concat_ws('|', '42', provider_id, hcpcs_code))[:8] AS key_hash,
        key_hash < '33333333' AS is_test,
        (5 * ('0x' || key_hash)::BIGINT // 4294967296)::INT AS fold
    FROM claims
    WHERE avg_medicare_payment > 0
),
training_samples AS NOT MATERIALIZED (
    SELECT 'all' AS scope, NULL AS part, x, y, z, label FROM examples WHERE NOT is_test
    UNION ALL
    SELECT 'type', provider_type, x, y, z, label FROM examples WHERE NOT is_test
    UNION ALL
    SELECT 'fold', other::VARCHAR, x, y, z, label
    FROM (SELECT *, unnest(range(5)) AS other FROM examples)
    WHERE other <> fold
),
linear_fits AS (
    SELECT
        scope,
        part,
        train_rows,
        xx * (yy * zz - yz * yz) - xy * (xy * zz - yz * xz) + xz * (xy * yz - yy * xz) AS det,
        if(det > 1e-12 * xx * yy * zz, det, NULL) AS divisor,
        (xl * (yy * zz - yz * yz) - xy * (yl * zz - yz * zl) + xz * (yl * yz - yy * zl)) / divisor
            AS coef_services,
        (xx * (yl * zz - yz * zl) - xl * (xy * zz - yz * xz) + xz * (xy * zl - yl * xz)) / divisor
            AS coef_beneficiaries,
        (xx * (yy * zl - yl * yz) - xy * (xy * zl - yl * xz) + xl * (xy * yz - yy * xz)) / divisor
            AS coef_charge,
        ml - coef_services * mx - coef_beneficiaries * my - coef_charge * mz AS intercept
    FROM (
        SELECT
            scope, part, count(*) AS train_rows,
            avg(x) AS mx, avg(y) AS my, avg(z) AS mz, avg(label) AS ml,
            var_pop(x) AS xx, var_pop(y) AS yy, var_pop(z) AS zz,
            covar_pop(x, y) AS xy, covar_pop(x, z) AS xz, covar_pop(y, z) AS yz,
            covar_pop(x, label) AS xl, covar_pop(y, label) AS yl, covar_pop(z, label) AS zl
        FROM training_samples
        GROUP BY scope, part
    )
),
final_metrics AS (
    FROM run_metrics
    WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_value DESC
    ) = 1
),
scored_runs AS (
    SELECT model_runs.*, run_name AS model, r2, rmse, mae
    FROM model_runs
    LEFT JOIN (
        SELECT
            run_id,
            max(metric_value) FILTER (metric_name = 'r2') AS r2,
            max(metric_value) FILTER (metric_name = 'rmse') AS rmse,
            max(metric_value) FILTER (metric_name = 'mae') AS mae
        FROM final_metrics
        GROUP BY run_id
    ) USING (run_id)
),
-- The source's spellings of the 28 claim fields, in source order.
declared AS (
    SELECT [
        'Rndrng_NPI', 'Rndrng_Prvdr_Last_Org_Name', 'Rndrng_Prvdr_First_Name', 'Rndrng_Prvdr_MI',
        'Rndrng_Prvdr_Crdntls', 'Rndrng_Prvdr_Ent_Cd', 'Rndrng_Prvdr_St1', 'Rndrng_Prvdr_St2',
        'Rndrng_Prvdr_City', 'Rndrng_Prvdr_State_Abrvtn', 'Rndrng_Prvdr_State_FIPS',
        'Rndrng_Prvdr_Zip5', 'Rndrng_Prvdr_RUCA', 'Rndrng_Prvdr_RUCA_Desc', 'Rndrng_Prvdr_Cntry',
        'Rndrng_Prvdr_Type', 'Rndrng_Prvdr_Mdcr_Prtcptg_Ind', 'HCPCS_Cd', 'HCPCS_Desc',
        'HCPCS_Drug_Ind', 'Place_Of_Srvc', 'Tot_Benes', 'Tot_Srvcs', 'Tot_Bene_Day_Srvcs',
        'Avg_Sbmtd_Chrg', 'Avg_Mdcr_Alowd_Amt', 'Avg_Mdcr_Pymt_Amt', 'Avg_Mdcr_Stdzd_Amt'
    ] AS spellings
),
responses AS (
    SELECT
        * EXCLUDE (response_body, body),
        CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS records,
        coalesce(
            http_status = 200 AND len(records) = len(list_filter(records, lambda r: r ^@ '{')),
            false
        ) AS is_good
    FROM (
        -- DuckDB would accept a comma before a closing bracket, which JSON does not allow.
        SELECT *, if(
            regexp_matches(regexp_replace(response_body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[]}]'),
            NULL,
            try_cast(response_body AS JSON)
        ) AS body
        FROM api_pages
    )
),
latest_pages AS (
    FROM responses
    WHERE is_good
    QUALIFY request_id = max(request_id) OVER (PARTITION BY pull_id, page_offset)
),
pull_ends AS (
    SELECT pull_id, min(page_offset) AS end_offset
    FROM latest_pages
    WHERE len(records) = 0
    GROUP BY pull_id
),
page_records AS (
    SELECT
        pull_id,
        page_offset,
        record_no::INT AS record_no,
        request_id,
        nullif(record ->> 'Rndrng_NPI', '') AS rndrng_npi,
        nullif(record ->> 'Rndrng_Prvdr_Last_Org_Name', '') AS rndrng_prvdr_last_org_name,
        nullif(record ->> 'Rndrng_Prvdr_First_Name', '') AS rndrng_prvdr_first_name,
        nullif(record ->> 'Rndrng_Prvdr_MI', '') AS rndrng_prvdr_mi,
        nullif(record ->> 'Rndrng_Prvdr_Crdntls', '') AS rndrng_prvdr_crdntls,
        nullif(record ->> 'Rndrng_Prvdr_Ent_Cd', '') AS rndrng_prvdr_ent_cd,
        nullif(record ->> 'Rndrng_Prvdr_St1', '') AS rndrng_prvdr_st1,
        nullif(record ->> 'Rndrng_Prvdr_St2', '') AS rndrng_prvdr_st2,
        nullif(record ->> 'Rndrng_Prvdr_City', '') AS rndrng_prvdr_city,
        nullif(record ->> 'Rndrng_Prvdr_State_Abrvtn', '') AS rndrng_prvdr_state_abrvtn,
        nullif(record ->> 'Rndrng_Prvdr_State_FIPS', '') AS rndrng_prvdr_state_fips,
        nullif(record ->> 'Rndrng_Prvdr_Zip5', '') AS rndrng_prvdr_zip5,
        nullif(record ->> 'Rndrng_Prvdr_RUCA', '') AS rndrng_prvdr_ruca,
        nullif(record ->> 'Rndrng_Prvdr_RUCA_Desc', '') AS rndrng_prvdr_ruca_desc,
        nullif(record ->> 'Rndrng_Prvdr_Cntry', '') AS rndrng_prvdr_cntry,
        nullif(record ->> 'Rndrng_Prvdr_Type', '') AS rndrng_prvdr_type,
        nullif(record ->> 'Rndrng_Prvdr_Mdcr_Prtcptg_Ind', '') AS rndrng_prvdr_mdcr_prtcptg_ind,
        nullif(record ->> 'HCPCS_Cd', '') AS hcpcs_cd,
        nullif(record ->> 'HCPCS_Desc', '') AS hcpcs_desc,
        nullif(record ->> 'HCPCS_Drug_Ind', '') AS hcpcs_drug_ind,
        nullif(record ->> 'Place_Of_Srvc', '') AS place_of_srvc,
        nullif(record ->> 'Tot_Benes', '') AS tot_benes,
        nullif(record ->> 'Tot_Srvcs', '') AS tot_srvcs,
        nullif(record ->> 'Tot_Bene_Day_Srvcs', '') AS tot_bene_day_srvcs,
        nullif(record ->> 'Avg_Sbmtd_Chrg', '') AS avg_sbmtd_chrg,
        nullif(record ->> 'Avg_Mdcr_Alowd_Amt', '') AS avg_mdcr_alowd_amt,
        nullif(record ->> 'Avg_Mdcr_Pymt_Amt', '') AS avg_mdcr_pymt_amt,
        nullif(record ->> 'Avg_Mdcr_Stdzd_Amt', '') AS avg_mdcr_stdzd_amt
    FROM (
        SELECT
            pull_id, page_offset, request_id,
            unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM latest_pages
    )
),
landed_records AS (
    SELECT * EXCLUDE (pull_id, page_offset, record_no, request_id, end_offset)
    FROM page_records LEFT JOIN pull_ends USING (pull_id)
    WHERE end_offset IS NULL OR page_offset < end_offset
),
csv_records AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: if(f ^@ '"', replace(f[2:-2], '""', '"'), f)
        ) AS fields
    FROM csv_lines
),
csv_headers AS (SELECT file_id, fields AS names FROM csv_records WHERE line_no = 0),
csv_data AS (FROM csv_records JOIN csv_headers USING (file_id) WHERE line_no <> 0)
