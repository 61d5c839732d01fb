WITH peers AS (
    SELECT
        hcpcs_code,
        place_of_service,
        count(*) AS peer_rows,
        list_sort(list(avg_submitted_charge))[ceil(0.25 * count(*))::BIGINT] AS charge_q1,
        list_sort(list(avg_submitted_charge))[ceil(0.75 * count(*))::BIGINT] AS charge_q3
    FROM claims
    GROUP BY hcpcs_code, place_of_service
)
SELECT
    provider_id, hcpcs_code, place_of_service, avg_submitted_charge, peer_rows, charge_q1,
    charge_q3, charge_q3 + 3 * (charge_q3 - charge_q1) AS upper_fence
FROM claims JOIN peers USING (hcpcs_code, place_of_service)
WHERE peer_rows >= 11 AND avg_submitted_charge > upper_fence
