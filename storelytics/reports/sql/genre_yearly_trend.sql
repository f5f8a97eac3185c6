WITH sold AS (
    SELECT year(invoice_date)::INT AS sales_year, genre.name AS genre_name,
           (100 * coalesce(sum(unit_price * quantity), 0))::BIGINT AS cents
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN track USING (track_id) JOIN genre USING (genre_id)
    WHERE invoice_date IS NOT NULL AND genre.name IS NOT NULL
    GROUP BY ALL
), standings AS (
    SELECT sales_year, genre_name, (cents * 0.01)::DECIMAL(24, 2) AS total_revenue,
           (100000 * cents // nullif(sum(cents) OVER (PARTITION BY sales_year), 0)::BIGINT
               * 0.001)::DECIMAL(24, 2) AS share_percent,
           rank() OVER (PARTITION BY sales_year ORDER BY cents DESC) AS genre_rank
    FROM sold
)
SELECT later.*, earlier.genre_rank - later.genre_rank AS rank_gain
FROM standings AS later
LEFT JOIN standings AS earlier
    ON earlier.genre_name = later.genre_name AND earlier.sales_year = later.sales_year - 1
