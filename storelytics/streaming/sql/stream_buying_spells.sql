WITH marked AS (
    SELECT customer_id, invoice_date, total,
           invoice_date - INTERVAL 90 DAY
               > lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS returned
    FROM invoice
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (returned) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS spell
    FROM marked
)
SELECT customer_id, min(invoice_date) AS spell_start, max(invoice_date) AS spell_end,
       count(*) AS num_orders, sum(total)::DECIMAL(24, 2) AS total_spent
FROM numbered
GROUP BY customer_id, spell
