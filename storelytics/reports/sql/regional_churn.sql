WITH buyers AS (
    SELECT any_value(country) AS country, count(DISTINCT invoice_id) AS orders,
           sum(unit_price * quantity) AS spend,
           max(invoice_date) < (SELECT max(invoice_date) - INTERVAL 3 MONTH FROM invoice) AS gone
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    GROUP BY customer_id
)
SELECT country, count(*) AS total_customers, count(*) FILTER (gone) AS churned_customers,
       (100000 * churned_customers // count(*) * 0.001)::DECIMAL(5, 2) AS churn_rate_percent,
       ((1000 * sum(orders))::BIGINT // count(*) * 0.001)::DECIMAL(24, 2) AS avg_order_count,
       ((1000 * sum(spend))::BIGINT // nullif(count(spend), 0) * 0.001)::DECIMAL(24, 2)
           AS avg_spending
FROM buyers
GROUP BY country
ORDER BY 4 DESC, 1 NULLS FIRST
