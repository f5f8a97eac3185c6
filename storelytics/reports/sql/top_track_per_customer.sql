WITH bought AS (
    SELECT customer_id, track_id, sum(unit_price * quantity)::DECIMAL(24, 2) AS total_spent,
           sum(quantity)::BIGINT AS total_quantity
    FROM invoice_line JOIN invoice USING (invoice_id)
    GROUP BY ALL
)
SELECT customer_id, first_name, last_name, name AS track_name, total_spent, total_quantity
FROM bought JOIN store_customer USING (customer_id) JOIN track USING (track_id)
QUALIFY total_spent IS NOT DISTINCT FROM max(total_spent) OVER (PARTITION BY customer_id)
ORDER BY total_spent DESC NULLS LAST, customer_id, track_id
