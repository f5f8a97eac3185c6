WITH active AS (
    SELECT DISTINCT customer_id FROM invoice
    WHERE invoice_date >= (SELECT max(invoice_date) - INTERVAL 3 MONTH FROM invoice)
)
SELECT count(*) AS total_customers,
       sum((active.customer_id IS NULL)::INT)::BIGINT AS churned_customers,
       (100000 * churned_customers // nullif(total_customers, 0) * 0.001)::DECIMAL(5, 2)
           AS churn_rate_percent
FROM store_customer LEFT JOIN active USING (customer_id)
