WITH sold AS (
    SELECT genre.name AS genre_name, (100 * sum(unit_price * quantity))::BIGINT AS cents
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track USING (track_id) JOIN genre USING (genre_id)
    JOIN album USING (album_id) JOIN artist USING (artist_id)
    WHERE country = 'USA'
    GROUP BY ALL
)
SELECT genre_name,
       (100000 * cents // nullif(sum(cents) OVER (), 0)::BIGINT * 0.001)::DECIMAL(24, 2)
           AS genre_percentage
FROM sold
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
