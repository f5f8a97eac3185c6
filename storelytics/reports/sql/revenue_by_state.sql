SELECT billing_country AS country, billing_state AS state,
       count(invoice_id) AS num_invoices, sum(total)::DECIMAL(24, 2) AS total_revenue
FROM invoice
GROUP BY ALL
ORDER BY 4 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST
