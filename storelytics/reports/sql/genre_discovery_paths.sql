WITH RECURSIVE discoveries AS (
    SELECT customer_id, genre.name, min(invoice_date) AS found_at
    FROM invoice JOIN store_customer USING (customer_id) JOIN invoice_line USING (invoice_id)
    JOIN track USING (track_id) JOIN genre USING (genre_id)
    WHERE invoice_date IS NOT NULL AND genre.name IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT customer_id, [name] AS genres, found_at, NULL::BIGINT AS days, NULL::BIGINT AS before,
           count(*) OVER (PARTITION BY name) AS followers
    FROM discoveries
    UNION ALL
    SELECT f.customer_id, genres || [name], d.found_at, d.found_at::DATE - f.found_at::DATE,
           f.followers, count(*) OVER (PARTITION BY genres, name) AS together
    FROM followed f JOIN discoveries d ON d.customer_id = f.customer_id AND d.found_at > f.found_at
    QUALIFY together >= 10
        AND 100 * together >= (SELECT count(DISTINCT customer_id) FROM discoveries)
)
SELECT genres, len(genres)::INT AS path_length, followers, followers / before AS confidence,
       median(days)::DECIMAL(24, 2) AS median_days
FROM followed
WHERE len(genres) > 1
GROUP BY ALL
