WITH favourites AS (
    SELECT customer_id, genre.name AS favourite_genre, count(*) OVER own AS genres
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN track USING (track_id) JOIN genre USING (genre_id)
    GROUP BY customer_id, genre_id, genre.name
    WINDOW own AS (PARTITION BY customer_id)
    QUALIFY row_number() OVER (
        own ORDER BY coalesce(sum(unit_price * quantity), 0) DESC, genre_id) = 1
)
SELECT customer_id, country, count(DISTINCT invoice_id) AS num_orders,
       max(invoice_date) AS last_purchase,
       coalesce(sum(unit_price * quantity), 0)::DECIMAL(24, 2) AS total_spent,
       coalesce(genres, 0) AS genre_count, favourite_genre,
       if(last_purchase >= (SELECT max(invoice_date) - INTERVAL 3 MONTH FROM invoice), 0, 1)
           AS is_inactive
FROM store_customer
LEFT JOIN favourites USING (customer_id)
LEFT JOIN invoice USING (customer_id) LEFT JOIN invoice_line USING (invoice_id)
GROUP BY customer_id, country, genres, favourite_genre
