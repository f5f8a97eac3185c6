WITH active AS (
    SELECT customer_id, country, date_trunc('quarter', invoice_date)::DATE AS quarter_start,
           coalesce(sum(total), 0) AS spend,
           quarter_start = min(quarter_start) OVER (PARTITION BY customer_id) AS is_first
    FROM invoice JOIN store_customer USING (customer_id)
    WHERE invoice_date IS NOT NULL
    GROUP BY 1, 2, 3
), previous AS (
    SELECT customer_id, country, (quarter_start + INTERVAL 3 MONTH)::DATE AS quarter_start,
           spend AS earlier
    FROM active
), moves AS (
    SELECT coalesce(active.country, previous.country) AS country, quarter_start, spend, earlier,
           is_first, coalesce(spend, 0) - coalesce(earlier, 0) AS change
    FROM active FULL JOIN previous USING (customer_id, quarter_start)
)
SELECT country, quarter_start,
       sum(coalesce(earlier, 0))::DECIMAL(24, 2) AS prior_revenue,
       sum(if(is_first, change, 0))::DECIMAL(24, 2) AS from_new,
       sum(if(NOT is_first AND earlier IS NULL, change, 0))::DECIMAL(24, 2) AS from_won_back,
       sum(if(spend > earlier, change, 0))::DECIMAL(24, 2) AS from_growing,
       sum(if(spend < earlier, change, 0))::DECIMAL(24, 2) AS from_shrinking,
       sum(if(spend IS NULL, change, 0))::DECIMAL(24, 2) AS from_lost,
       sum(coalesce(spend, 0))::DECIMAL(24, 2) AS revenue
FROM moves
WHERE quarter_start <= (SELECT max(invoice_date) FROM invoice)
GROUP BY ALL
