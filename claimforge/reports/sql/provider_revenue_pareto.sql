WITH totals AS (
    SELECT provider_id, sum(paid) AS total FROM provider_claims GROUP BY ALL HAVING total > 0
)
SELECT
    provider_id,
    row_number() OVER ranking AS rank_no,
    total::VARCHAR::DOUBLE AS total_payment,
    (sum(total) OVER ranking)::VARCHAR::DOUBLE AS running_payment,
    running_payment / (sum(total) OVER ())::VARCHAR::DOUBLE AS running_share,
    (1 + 10 * (rank_no - 1) // count(*) OVER ())::INT AS decile
FROM totals
WINDOW ranking AS (ORDER BY total DESC, provider_id)
