WITH records AS (
    SELECT customer_id, NULL::TIMESTAMP AS valid_from, country,
           [first_name, last_name, country, company, state, postal_code, phone, fax] AS details
    FROM store_customer
    UNION ALL
    SELECT customer_id, edited_at, country,
           [first_name, last_name, country, company, state, postal_code, phone, fax]
    FROM customer_edit
    WHERE customer_id IS NOT NULL AND edited_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, edited_at ORDER BY edit_id DESC) = 1
), changes AS (
    FROM records
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
), versions AS (
    SELECT customer_id, country, row_number() OVER timeline AS version,
           coalesce(valid_from, '-infinity') AS since,
           coalesce(lead(valid_from) OVER timeline, 'infinity') AS till
    FROM changes
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
), gaps AS (
    SELECT customer_id, invoice_date, invoice_date - INTERVAL 90 DAY
           > lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS starts_anew
    FROM invoice
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), spells AS (
    SELECT customer_id, min(invoice_date) AS spell_start, max(invoice_date) AS spell_end
    FROM (
        SELECT *, count(*) FILTER (starts_anew)
                  OVER (PARTITION BY customer_id ORDER BY invoice_date) AS spell
        FROM gaps
    )
    GROUP BY customer_id, spell
)
SELECT v.customer_id, version, spell_start, country,
       greatest(since, spell_start) AS overlap_start, least(till, spell_end) AS overlap_end,
       count(invoice_id) AS num_orders, coalesce(sum(total), 0)::DECIMAL(24, 2) AS total_spent
FROM versions v
JOIN spells s ON s.customer_id = v.customer_id AND since <= spell_end AND spell_start < till
LEFT JOIN invoice i ON i.customer_id = v.customer_id
    AND invoice_date >= since AND invoice_date < till
    AND invoice_date BETWEEN spell_start AND spell_end
GROUP BY ALL
