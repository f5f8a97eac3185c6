WITH bought AS (
    SELECT customer_id, invoice_id, invoice_date, unit_price * quantity AS amount,
           invoice_date >= (SELECT max(invoice_date) - INTERVAL 3 MONTH FROM invoice) AS recent
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
)
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       count(DISTINCT invoice_id) AS total_orders, sum(amount)::DECIMAL(24, 2) AS total_spent,
       if(NOT bool_or(recent), 1, 0) AS is_churned,
       CASE count(*) FILTER (recent) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted'
            ELSE 'updated' END AS action
FROM bought
GROUP BY customer_id
