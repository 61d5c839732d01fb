SELECT * REPLACE (
    nullif(provider_name, '') AS provider_name,
    coalesce(nullif(first_name, ''), 'Unknown') AS first_name,
    coalesce(nullif(credentials, ''), 'Unknown') AS credentials,
    nullif(entity_code, '') AS entity_code,
    nullif(address, '') AS address,
    nullif(city, '') AS city,
    nullif(state, '') AS state,
    nullif(provider_type, '') AS provider_type,
    nullif(hcpcs_code, '') AS hcpcs_code,
    nullif(hcpcs_desc, '') AS hcpcs_desc,
    nullif(drug_indicator, '') AS drug_indicator,
    nullif(place_of_service, '') AS place_of_service,
    nullif(provider_type_col, '') AS provider_type_col,
    nullif(state_col, '') AS state_col
)
FROM wide_claims
