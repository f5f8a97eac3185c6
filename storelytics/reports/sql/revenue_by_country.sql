SELECT billing_country AS country,
       count(invoice_id) AS num_invoices, sum(total)::DECIMAL(24, 2) AS total_revenue
FROM invoice
GROUP BY ALL
ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST
