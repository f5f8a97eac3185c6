WITH records AS (
    SELECT * FROM store_customer
    UNION ALL BY NAME
    SELECT * EXCLUDE (edit_id, edited_at), edited_at AS valid_from
    FROM customer_edit
    WHERE customer_id IS NOT NULL AND edited_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, edited_at ORDER BY edit_id DESC) = 1
), starts AS (
    SELECT *, [first_name, last_name, country, company, state, postal_code, phone, fax] AS details
    FROM records
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
), versions AS (
    SELECT customer_id, row_number() OVER timeline AS version, valid_from,
           lead(valid_from) OVER timeline AS valid_to,
           first_name, last_name, country, company, state, postal_code, phone, fax
    FROM starts
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT versions.*, count(invoice_id) AS num_orders,
       coalesce(sum(total), 0)::DECIMAL(24, 2) AS total_spent
FROM versions
LEFT JOIN invoice
    ON invoice.customer_id = versions.customer_id
    AND invoice_date >= coalesce(valid_from, '-infinity')
    AND invoice_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
