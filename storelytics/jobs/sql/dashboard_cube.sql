WITH sold AS (
    SELECT country, genre.name AS genre_name, year(invoice_date)::INT AS sales_year,
           invoice_id, customer_id, unit_price, quantity
    FROM invoice_line
    JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    LEFT JOIN track USING (track_id) LEFT JOIN genre USING (genre_id)
)
SELECT grouping(country, genre_name, sales_year)::INT AS rolled_up, country, genre_name, sales_year,
       sum(unit_price * quantity)::DECIMAL(24, 2) AS total_revenue,
       sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT invoice_id) AS num_invoices, count(DISTINCT customer_id) AS num_buyers
FROM sold
GROUP BY CUBE (country, genre_name, sales_year) HAVING count(*) > 0
