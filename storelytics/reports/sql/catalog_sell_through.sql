WITH stocked AS (
    SELECT genre.name AS genre_name, sum(quantity) > 0 AS sold,
           coalesce(sum(unit_price * quantity), 0) AS amount
    FROM track JOIN genre USING (genre_id)
    LEFT JOIN (FROM invoice_line SEMI JOIN invoice USING (invoice_id)) USING (track_id)
    GROUP BY track_id, genre.name
)
SELECT genre_name, count(*) AS tracks, count(*) FILTER (sold) AS tracks_sold,
       (100000 * tracks_sold // tracks * 0.001)::DECIMAL(5, 2) AS sold_percent,
       ((1000 * sum(amount))::BIGINT // tracks * 0.001)::DECIMAL(24, 2) AS revenue_per_track
FROM stocked
GROUP BY genre_name
ORDER BY sold_percent DESC, genre_name NULLS FIRST
