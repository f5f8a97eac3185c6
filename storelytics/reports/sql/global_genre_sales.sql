SELECT genre.name AS genre_name, sum(unit_price * quantity)::DECIMAL(24, 2) AS total_revenue,
       sum(quantity)::BIGINT AS total_quantity,
       rank() OVER (ORDER BY sum(unit_price * quantity) DESC NULLS LAST) AS genre_rank
FROM invoice_line
JOIN invoice USING (invoice_id) JOIN track USING (track_id) JOIN genre USING (genre_id)
GROUP BY genre.name
ORDER BY genre_rank, genre_name NULLS FIRST
