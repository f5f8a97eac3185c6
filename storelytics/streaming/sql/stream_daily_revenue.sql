SELECT billing_country AS country, invoice_date::DATE AS sales_day,
       count(*) AS num_invoices, sum(total)::DECIMAL(24, 2) AS total_revenue
FROM invoice
GROUP BY ALL
