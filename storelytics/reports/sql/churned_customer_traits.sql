WITH buyers AS (
    SELECT any_value(country) AS country, count(DISTINCT invoice_id) AS orders,
           max(invoice_date)::DATE - min(invoice_date)::DATE AS tenure,
           (1000 * sum(unit_price * quantity))::BIGINT AS mills,
           if(max(invoice_date) < (SELECT max(invoice_date) - INTERVAL 3 MONTH FROM invoice), 1, 0)
               AS is_churned
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    GROUP BY customer_id
)
SELECT country, is_churned, count(*) AS customers,
       ((1000 * sum(tenure))::BIGINT // nullif(count(tenure), 0) * 0.001)::DECIMAL(24, 2)
           AS avg_tenure_days,
       ((1000 * sum(orders))::BIGINT // count(*) * 0.001)::DECIMAL(24, 2) AS avg_orders,
       (sum(mills)::BIGINT // nullif(count(mills), 0) * 0.001)::DECIMAL(24, 2)
           AS avg_lifetime_value,
       (median(mills)::BIGINT * 0.001)::DECIMAL(24, 2) AS median_lifetime_value,
       (100000 * count(*) FILTER (orders = 1) // count(*) * 0.001)::DECIMAL(5, 2)
           AS one_time_percent
FROM buyers
GROUP BY country, is_churned
