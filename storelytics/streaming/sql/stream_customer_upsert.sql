SELECT customer_id, first_name, last_name, country,
       coalesce(company, 'N/A') AS company, coalesce(state, 'Unknown') AS state,
       coalesce(postal_code, '00000') AS postal_code, coalesce(phone, 'Missing') AS phone,
       coalesce(fax, 'N/A') AS fax, edit_id AS last_edit_id
FROM (FROM store_customer UNION ALL BY NAME FROM customer_edit)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC NULLS LAST) = 1
