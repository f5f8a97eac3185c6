SELECT invoice_id, total, count(invoice_line_id) AS line_count,
       sum(unit_price * quantity)::DECIMAL(24, 2) AS line_revenue,
       (total - line_revenue)::DECIMAL(24, 2) AS difference,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN total IS NULL OR bool_or(unit_price * quantity IS NULL) THEN 'missing_amount'
            WHEN difference != 0 THEN 'mismatch' END AS finding
FROM invoice LEFT JOIN invoice_line USING (invoice_id)
GROUP BY invoice_id, total HAVING finding IS NOT NULL
