WITH repeats AS (
    SELECT invoice_id,
           min(invoice_id) OVER (
               PARTITION BY customer_id, invoice_date, billing_country, billing_state, billing_city,
                            total) AS original_id,
           customer_id, invoice_date, total
    FROM invoice
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
    QUALIFY invoice_id != original_id
), contents AS (
    SELECT invoice_id, list_sort(list((track_id, unit_price, quantity)::VARCHAR)) AS lines
    FROM (SELECT DISTINCT * FROM invoice_line)
    GROUP BY invoice_id
)
SELECT repeats.*, own.lines IS NOT DISTINCT FROM original.lines AS same_lines
FROM repeats
LEFT JOIN contents own ON own.invoice_id = repeats.invoice_id
LEFT JOIN contents original ON original.invoice_id = repeats.original_id
