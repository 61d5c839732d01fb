WITH pulls AS (
    SELECT
        pull_id,
        count(*) AS requests,
        count(*) FILTER (NOT is_good) AS failed_requests,
        end_offset,
        range(0, coalesce(end_offset, max(page_offset) + 1), max(page_size)) AS expected
    FROM responses LEFT JOIN pull_ends USING (pull_id)
    GROUP BY pull_id, end_offset
),
counted AS (
    SELECT
        pull_id,
        requests,
        failed_requests,
        end_offset,
        count(page_offset) FILTER (end_offset IS NULL OR page_offset < end_offset) AS pages,
        coalesce(
            sum(len(page.records)) FILTER (end_offset IS NULL OR page_offset < end_offset), 0
        )::BIGINT AS records,
        coalesce(sum(len(page.records)) FILTER (page_offset > end_offset), 0)::BIGINT
            AS records_after_end,
        len(expected) - count(*) FILTER (list_contains(expected, page_offset)) AS missing_pages
    FROM pulls LEFT JOIN latest_pages AS page USING (pull_id)
    GROUP BY pull_id, requests, failed_requests, end_offset, expected
)
SELECT *, end_offset IS NOT NULL AND missing_pages = 0 AND records_after_end = 0 AS is_complete
FROM counted
