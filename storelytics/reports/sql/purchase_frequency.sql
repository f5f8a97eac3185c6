SELECT customer_id, first_name, last_name, count(*) AS num_purchases
FROM invoice JOIN store_customer USING (customer_id)
GROUP BY ALL
ORDER BY 4 DESC, 1
