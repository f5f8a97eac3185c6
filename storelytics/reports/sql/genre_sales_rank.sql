SELECT genre.name AS genre_name, sum(unit_price * quantity)::DECIMAL(24, 2) AS total_revenue,
       rank() OVER (ORDER BY sum(unit_price * quantity) DESC NULLS LAST) AS genre_rank
FROM invoice_line
JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
JOIN track USING (track_id) JOIN genre USING (genre_id)
JOIN album USING (album_id) JOIN artist USING (artist_id)
WHERE country = 'USA'
GROUP BY genre.name
ORDER BY genre_rank, genre_name NULLS FIRST
