SELECT any_value(artist.name) AS artist_name,
       sum(unit_price * quantity)::DECIMAL(24, 2) AS total_sales
FROM invoice_line
JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
JOIN track USING (track_id) JOIN album USING (album_id) JOIN artist USING (artist_id)
WHERE country = 'USA'
GROUP BY artist_id
ORDER BY total_sales DESC NULLS LAST, artist_id
LIMIT 1
