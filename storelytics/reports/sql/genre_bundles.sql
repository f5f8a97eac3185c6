WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, genre.name
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track USING (track_id) JOIN genre USING (genre_id)
    WHERE genre.name IS NOT NULL
), population AS (
    SELECT count(DISTINCT customer_id) FROM held
), common(customer_id, genres) AS (
    SELECT customer_id, [name] FROM held
    UNION ALL
    SELECT customer_id, list_append(genres, name)
    FROM common JOIN held USING (customer_id)
    WHERE name > genres[-1]
    QUALIFY 20 * count(*) OVER (PARTITION BY genres, name) >= (FROM population)
)
SELECT genres, len(genres)::INT AS bundle_size, count(*) AS buyers,
       (100000 * count(*) // (FROM population) * 0.001)::DECIMAL(5, 2) AS support_percent
FROM common WHERE len(genres) > 1
GROUP BY genres HAVING count(*) >= 2
