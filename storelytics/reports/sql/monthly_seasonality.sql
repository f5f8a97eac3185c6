SELECT monthname(invoice_date) AS month,
       count(invoice_id) AS total_orders, sum(total)::DECIMAL(24, 2) AS total_revenue
FROM invoice
GROUP BY 1
ORDER BY min(month(invoice_date)) NULLS FIRST
