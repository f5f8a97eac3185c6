WITH sold AS (
    SELECT artist_id, artist.name AS artist_name, genre_id, unit_price * quantity AS amount
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track USING (track_id) JOIN album USING (album_id) JOIN artist USING (artist_id)
    WHERE country = 'USA'
), overall AS (
    SELECT artist_id, artist_name, sum(amount)::DECIMAL(24, 2) AS total_sales
    FROM sold GROUP BY ALL
), known_for AS (
    SELECT artist_id, name AS genre_name, sum(amount)::DECIMAL(24, 2) AS genre_sales
    FROM sold JOIN genre USING (genre_id)
    GROUP BY artist_id, genre_id, name
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY sum(amount) DESC NULLS LAST, genre_id) = 1
)
SELECT overall.*, rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS artist_rank,
       genre_name, genre_sales
FROM overall LEFT JOIN known_for USING (artist_id)
