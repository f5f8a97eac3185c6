WITH sold AS (
    SELECT country, genre.name AS genre_name,
           (100 * coalesce(sum(unit_price * quantity), 0))::BIGINT AS cents
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track USING (track_id) JOIN genre USING (genre_id)
    WHERE genre.name IS NOT NULL
    GROUP BY ALL
), home AS (
    SELECT genre_name, cents AS home_cents FROM sold WHERE country = 'USA'
), listed AS (
    SELECT country, genre_name FROM sold UNION SELECT country, home.genre_name FROM sold, home
), shares AS (
    SELECT country, genre_name,
           (100000 * coalesce(cents, 0) // nullif(sum(cents) OVER place, 0)::BIGINT
               * 0.001)::DECIMAL(24, 2) AS share_percent,
           (100000 * coalesce(home_cents, 0) // nullif(sum(home_cents) OVER place, 0)::BIGINT
               * 0.001)::DECIMAL(24, 2) AS home_share_percent
    FROM listed LEFT JOIN sold USING (country, genre_name) LEFT JOIN home USING (genre_name)
    WHERE country != 'USA'
    WINDOW place AS (PARTITION BY country)
)
SELECT *, (share_percent - home_share_percent)::DECIMAL(24, 2) AS gap_points FROM shares
