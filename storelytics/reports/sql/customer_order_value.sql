SELECT customer_id, first_name, last_name, count(*) AS num_orders,
       sum(total)::DECIMAL(24, 2) AS total_spent,
       ((10000000 * sum(total))::BIGINT // nullif(count(total), 0) * 0.0000001)::DECIMAL(14, 6)
           AS avg_order_value
FROM invoice JOIN store_customer USING (customer_id)
GROUP BY ALL
ORDER BY 5 DESC NULLS LAST, 1
