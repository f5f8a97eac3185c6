WITH billed AS (
    SELECT billing_country AS country, date_trunc('month', invoice_date)::DATE AS month_start,
           count(*) AS total_orders, (100 * coalesce(sum(total), 0))::BIGINT AS cents
    FROM invoice WHERE invoice_date IS NOT NULL GROUP BY ALL
)
SELECT m.country, m.month_start, m.total_orders, (m.cents * 0.01)::DECIMAL(24, 2) AS total_revenue,
       (sum(m.cents * 0.01) OVER (PARTITION BY m.country ORDER BY m.month_start))::DECIMAL(24, 2)
           AS running_revenue,
       (100000 * (m.cents - month_ago.cents) // nullif(month_ago.cents, 0) * 0.001)::DECIMAL(24, 2)
           AS month_growth_percent,
       (100000 * (m.cents - year_ago.cents) // nullif(year_ago.cents, 0) * 0.001)::DECIMAL(24, 2)
           AS year_growth_percent
FROM billed AS m
LEFT JOIN billed AS month_ago ON month_ago.country IS NOT DISTINCT FROM m.country
    AND month_ago.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN billed AS year_ago ON year_ago.country IS NOT DISTINCT FROM m.country
    AND year_ago.month_start + INTERVAL 1 YEAR = m.month_start
