WITH owns AS (
    SELECT customer_id, album_id, count(*) OVER (PARTITION BY customer_id) AS albums
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track USING (track_id) JOIN album USING (album_id)
    GROUP BY customer_id, album_id
    QUALIFY albums >= 5
)
SELECT one.customer_id AS customer1, other.customer_id AS customer2, count(*) AS shared_albums,
       count(*) / (max(one.albums + other.albums) - count(*)) AS similarity
FROM owns AS one JOIN owns AS other USING (album_id)
WHERE one.customer_id < other.customer_id
GROUP BY 1, 2 HAVING similarity >= 0.5
