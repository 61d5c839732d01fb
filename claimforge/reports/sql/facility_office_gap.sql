WITH places AS (
    SELECT
        hcpcs_code,
        place_of_service,
        sum(total_services) AS services,
        sum(total_services * avg_medicare_payment) / services AS payment
    FROM claims
    WHERE avg_medicare_payment > 0
    GROUP BY hcpcs_code, place_of_service
)
SELECT
    hcpcs_code,
    facility.services AS facility_services,
    office.services AS office_services,
    facility.payment AS facility_payment,
    office.payment AS office_payment,
    office.payment / facility.payment AS office_to_facility
FROM places AS facility JOIN places AS office USING (hcpcs_code)
WHERE facility.place_of_service = 'F' AND office.place_of_service = 'O'
