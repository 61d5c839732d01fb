WITH trusted AS (
    FROM latest_pages AS page
    WHERE len(records) > 0 OR NOT EXISTS (
        FROM latest_pages
        WHERE pull_id = page.pull_id AND page_offset > page.page_offset AND len(records) > 0
    )
),
true_ends AS (
    SELECT pull_id, min(page_offset) AS end_offset FROM trusted WHERE len(records) = 0 GROUP BY ALL
),
pulls AS (
    SELECT pull_id, end_offset, max(page_size) AS step, greatest(max(page_offset), 0) AS highest
    FROM responses LEFT JOIN true_ends USING (pull_id)
    GROUP BY pull_id, end_offset
),
expected AS (
    SELECT *, unnest(range(0, coalesce(end_offset, highest + step + 1), step)) AS page_offset
    FROM pulls
),
missing AS (
    SELECT
        *,
        page_offset // step - row_number() OVER (PARTITION BY pull_id ORDER BY page_offset)
            AS stretch
    FROM expected ANTI JOIN trusted USING (pull_id, page_offset)
)
SELECT
    pull_id,
    min(page_offset) AS first_offset,
    if(max(page_offset) > highest, NULL, max(page_offset)) AS last_offset,
    step AS page_size,
    if(max(page_offset) > highest, NULL, count(*)) AS page_count
FROM missing
GROUP BY pull_id, step, highest, stretch
