SELECT min(artist.name) AS artist_name, count(DISTINCT artist.name) AS spellings,
       sum(unit_price * quantity)::DECIMAL(24, 2) AS artist_revenue
FROM invoice_line
JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
JOIN track USING (track_id) JOIN genre USING (genre_id)
JOIN album USING (album_id) JOIN artist USING (artist_id)
WHERE lower(strip_accents(country)) = 'usa'
GROUP BY lower(strip_accents(artist.name))
