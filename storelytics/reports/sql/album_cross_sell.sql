WITH owns AS (
    SELECT DISTINCT customer_id, album_id
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track USING (track_id) JOIN album USING (album_id)
), votes AS (
    SELECT owned, album_id, count(*) AS weight
    FROM owns AS one(customer_id, owned) JOIN owns USING (customer_id)
    WHERE owned != album_id
    GROUP BY owned, album_id
    QUALIFY row_number() OVER (PARTITION BY owned ORDER BY count(*) DESC, album_id) <= 10
), scores AS (
    SELECT customer_id, album_id, sum(weight)::BIGINT AS score
    FROM owns AS one(customer_id, owned) JOIN votes USING (owned)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, album_id) AS pick_rank
FROM scores ANTI JOIN owns USING (customer_id, album_id)
QUALIFY pick_rank <= 3
