SELECT
    published_utc::DATE AS published_day,
    count(*) AS revision_count,
    count(*) FILTER (received_at > published_at + INTERVAL 24 HOUR) AS late_count,
    count(*) FILTER (is_valid) AS valid_count,
    count(*) FILTER (NOT is_valid) AS rejected_count,
    coalesce(sum(paid) FILTER (is_valid), 0)::VARCHAR::DOUBLE AS total_payment
FROM revisions
GROUP BY published_day
