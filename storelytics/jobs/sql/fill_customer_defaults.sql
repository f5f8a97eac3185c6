SELECT * REPLACE (
    coalesce(company, 'N/A') AS company,
    coalesce(state, 'Unknown') AS state,
    coalesce(postal_code, '00000') AS postal_code,
    coalesce(phone, 'Missing') AS phone,
    coalesce(fax, 'N/A') AS fax
)
FROM store_customer
