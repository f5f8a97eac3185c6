SELECT customer_id, any_value(country) AS country,
       min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       last_purchase::DATE - first_purchase::DATE AS tenure_days,
       count(DISTINCT invoice_id) AS total_orders,
       sum(unit_price * quantity)::DECIMAL(24, 2) AS total_spent,
       ((1000 * total_spent)::BIGINT // total_orders * 0.001)::DECIMAL(24, 2) AS avg_order_value,
       if(last_purchase < (SELECT max(invoice_date) - INTERVAL 3 MONTH FROM invoice), 1, 0)
           AS is_churned
FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
GROUP BY customer_id
ORDER BY total_spent DESC NULLS LAST, customer_id
