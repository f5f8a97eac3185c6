SELECT any_value(track.name) AS track_name, any_value(genre.name) AS genre_name,
       sum(unit_price * quantity)::DECIMAL(24, 2) AS total_sales,
       sum(quantity)::BIGINT AS total_quantity
FROM invoice_line
JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
JOIN track USING (track_id) JOIN genre USING (genre_id)
JOIN album USING (album_id) JOIN artist USING (artist_id)
WHERE country = 'USA'
GROUP BY track_id
ORDER BY total_sales DESC NULLS LAST, track_id
LIMIT 5
