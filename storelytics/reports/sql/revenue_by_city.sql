SELECT billing_country AS country, billing_state AS state, billing_city AS city,
       count(invoice_id) AS num_invoices, sum(total)::DECIMAL(24, 2) AS total_revenue
FROM invoice
GROUP BY ALL
ORDER BY 5 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
