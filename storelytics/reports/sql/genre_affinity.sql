WITH held AS (
    SELECT DISTINCT customer_id, genre.name
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track USING (track_id) JOIN genre USING (genre_id)
)
SELECT genre1, genre2, count(*) AS times_purchased_together
FROM held AS one(customer_id, genre1) JOIN held AS other(customer_id, genre2) USING (customer_id)
WHERE genre1 < genre2
GROUP BY ALL
ORDER BY 3 DESC, 1, 2
LIMIT 3
