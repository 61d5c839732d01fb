SELECT * EXCLUDE (received_at, published_utc, charged, paid, exact_ratio, ratio, is_valid)
FROM revisions
WHERE is_valid
