WITH typed AS (
    SELECT
        hcpcs_cd,
        nullif(regexp_extract(COLUMNS('^(rndrng_npi|tot_benes)$'), '^-?[0-9]{1,18}$'), '')::BIGINT
            AS '\1',
        nullif(regexp_extract(
            COLUMNS('^(tot_srvcs|avg_sbmtd_chrg|avg_mdcr_pymt_amt)$'), '^-?[0-9]{1,18}(\.[0-9]+)?$'
        ), '')::DOUBLE AS '\1'
    FROM landed_records
),
clean AS (
    SELECT *, md5(concat_ws('|', '42', rndrng_npi, hcpcs_cd)) < '33333333' AS is_test
    FROM typed
    WHERE avg_sbmtd_chrg > 0 AND tot_srvcs > 0 AND tot_benes >= 11
)
SELECT 'raw_records' AS output_name, count(*) AS row_count FROM typed
UNION ALL SELECT 'clean_claims', count(*) FROM clean
UNION ALL SELECT 'fact_claims', count(*) FROM clean
UNION ALL SELECT 'dim_provider', count(*) FROM (SELECT DISTINCT rndrng_npi FROM clean)
UNION ALL SELECT 'dim_procedure', count(*) FROM (SELECT DISTINCT hcpcs_cd FROM clean)
UNION ALL SELECT 'train_examples', count(*) FROM clean WHERE avg_mdcr_pymt_amt > 0 AND NOT is_test
UNION ALL SELECT 'test_examples', count(*) FROM clean WHERE avg_mdcr_pymt_amt > 0 AND is_test
UNION ALL SELECT 'model_runs', 3
