WITH held AS (
    SELECT DISTINCT customer_id, artist.name
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track USING (track_id) JOIN album USING (album_id) JOIN artist USING (artist_id)
)
SELECT artist1, artist2, count(*) AS pair_count
FROM held AS one(customer_id, artist1) JOIN held AS other(customer_id, artist2) USING (customer_id)
WHERE artist1 < artist2
GROUP BY ALL
ORDER BY 3 DESC, 1, 2
LIMIT 3
