WITH sold AS (
    SELECT genre.name AS genre_name, album_id, unit_price * quantity AS amount
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track USING (track_id) JOIN genre USING (genre_id)
    WHERE country = 'USA'
), podium AS (
    SELECT genre_name FROM sold GROUP BY genre_name
    ORDER BY sum(amount) DESC NULLS LAST, genre_name NULLS FIRST LIMIT 3
)
SELECT genre_name, title AS album_title, name AS artist_name,
       sum(amount)::DECIMAL(24, 2) AS revenue,
       row_number() OVER (
           PARTITION BY genre_name
           ORDER BY sum(amount) DESC NULLS LAST, title NULLS FIRST, name NULLS FIRST) AS rn
FROM sold JOIN podium USING (genre_name) JOIN album USING (album_id) JOIN artist USING (artist_id)
GROUP BY genre_name, title, name
QUALIFY rn = 1
