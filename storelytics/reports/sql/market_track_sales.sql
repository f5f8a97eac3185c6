SELECT invoice_line_id, (unit_price * quantity)::DECIMAL(24, 2) AS revenue, track_id,
       track.name AS track_name, genre.name AS genre_name, artist.name AS artist_name
FROM invoice_line
JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
JOIN track USING (track_id) JOIN genre USING (genre_id)
JOIN album USING (album_id) JOIN artist USING (artist_id)
WHERE country = 'USA'
