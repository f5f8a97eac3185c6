WITH held AS (
    SELECT DISTINCT customer_id, title
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track USING (track_id) JOIN album USING (album_id)
)
SELECT album1, album2, count(*) AS pair_count
FROM held AS one(customer_id, album1) JOIN held AS other(customer_id, album2) USING (customer_id)
WHERE album1 < album2
GROUP BY ALL
ORDER BY 3 DESC, 1, 2
LIMIT 3
