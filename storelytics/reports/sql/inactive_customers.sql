SELECT customer_id, first_name, last_name
FROM store_customer
LEFT JOIN (SELECT customer_id, max(invoice_date) AS seen FROM invoice GROUP BY ALL)
    USING (customer_id)
WHERE (seen >= (SELECT max(invoice_date) - INTERVAL 3 MONTH FROM invoice)) IS NOT TRUE
ORDER BY seen NULLS FIRST, customer_id
