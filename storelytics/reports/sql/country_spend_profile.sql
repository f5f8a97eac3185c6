SELECT country, count(DISTINCT customer_id) AS total_customers,
       ((1000 * sum(unit_price * quantity))::BIGINT // total_customers * 0.001)::DECIMAL(24, 2)
           AS avg_spent_per_customer,
       ((1000 * sum(quantity))::BIGINT // total_customers * 0.001)::DECIMAL(24, 2)
           AS avg_tracks_per_customer
FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
GROUP BY country
ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST
