WITH charts AS (
    SELECT date_trunc('week', invoice_date)::DATE - 7 * weeks_back::INT AS window_start,
           genre.name AS genre_name,
           count(DISTINCT invoice_id) AS num_invoices,
           coalesce(sum(unit_price * quantity), 0)::DECIMAL(24, 2) AS total_revenue
    FROM invoice JOIN invoice_line USING (invoice_id) JOIN track USING (track_id)
    JOIN genre USING (genre_id), range(4) AS windows(weeks_back)
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY window_start ORDER BY total_revenue DESC) AS genre_rank
FROM charts
