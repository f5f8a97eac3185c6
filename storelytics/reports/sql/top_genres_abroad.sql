SELECT country, genre.name AS genre_name,
       sum(unit_price * quantity)::DECIMAL(24, 2) AS total_revenue,
       rank() OVER (
           PARTITION BY country ORDER BY sum(unit_price * quantity) DESC NULLS LAST) AS genre_rank
FROM invoice_line
JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
JOIN track USING (track_id) JOIN genre USING (genre_id)
WHERE country != 'USA'
GROUP BY country, genre.name
QUALIFY genre_rank = 1
ORDER BY country, genre_name NULLS FIRST
