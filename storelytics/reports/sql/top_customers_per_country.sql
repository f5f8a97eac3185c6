SELECT customer_id, first_name, last_name, country, total_revenue,
       rank() OVER (PARTITION BY country ORDER BY total_revenue DESC NULLS LAST) AS rnk
FROM (SELECT customer_id, sum(total)::DECIMAL(24, 2) AS total_revenue FROM invoice GROUP BY ALL)
JOIN store_customer USING (customer_id)
QUALIFY rnk <= 5
ORDER BY country NULLS FIRST, rnk, customer_id
