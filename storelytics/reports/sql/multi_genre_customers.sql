WITH tried AS (
    SELECT DISTINCT customer_id, genre_id
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN track USING (track_id) JOIN genre USING (genre_id)
)
SELECT customer_id, first_name, last_name, count(*) AS genre_count
FROM tried JOIN store_customer USING (customer_id)
GROUP BY ALL HAVING count(*) >= 3
ORDER BY 4 DESC, 1
