WITH fans AS (
    SELECT customer_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS audience,
           count(DISTINCT customer_id) OVER () AS everybody
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track USING (track_id) JOIN album USING (album_id) JOIN artist USING (artist_id)
    GROUP BY customer_id, artist_id
)
SELECT one.artist_id AS antecedent_id, other.artist_id AS consequent_id, count(*) AS pair_count,
       count(*) / max(one.everybody) AS support, count(*) / max(one.audience) AS confidence,
       confidence * max(one.everybody) / max(other.audience) AS lift
FROM fans AS one JOIN fans AS other USING (customer_id)
WHERE one.artist_id != other.artist_id
GROUP BY 1, 2 HAVING count(*) >= 5
