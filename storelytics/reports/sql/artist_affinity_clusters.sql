WITH RECURSIVE fans AS (
    SELECT customer_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS audience
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track USING (track_id) JOIN album USING (album_id) JOIN artist USING (artist_id)
    GROUP BY customer_id, artist_id
), linked AS (
    SELECT one.artist_id, other.artist_id AS other_id
    FROM fans AS one JOIN fans AS other USING (customer_id)
    WHERE one.artist_id != other.artist_id
    GROUP BY 1, 2
    HAVING count(*) >= 3 AND 100 * count(*) >= 15 * (max(one.audience + other.audience) - count(*))
), reaches(artist_id, reached) AS (
    SELECT DISTINCT artist_id, artist_id FROM fans
    UNION
    SELECT reaches.artist_id, other_id FROM reaches JOIN linked ON linked.artist_id = reached
)
SELECT artist_id, min(reached) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM linked WHERE linked.artist_id = reaches.artist_id) AS links
FROM reaches
GROUP BY artist_id
