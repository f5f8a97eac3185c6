SELECT country, count(customer_id) AS num_customers
FROM store_customer
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS FIRST
