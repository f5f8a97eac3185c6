WITH bounds AS (
    SELECT max(invoice_date) - INTERVAL 1 YEAR AS middle,
           max(invoice_date) - INTERVAL 2 YEAR AS start
    FROM invoice
), periods AS (
    SELECT customer_id, country,
           coalesce(sum(total) FILTER (invoice_date <= middle), 0)::DECIMAL(24, 2) AS prior_spend,
           coalesce(sum(total) FILTER (invoice_date > middle), 0)::DECIMAL(24, 2) AS recent_spend
    FROM invoice JOIN store_customer USING (customer_id) JOIN bounds ON invoice_date > start
    GROUP BY ALL
)
SELECT *,
       ((10000000 * (prior_spend - recent_spend))::BIGINT // (100 * prior_spend)::BIGINT
           * 0.001)::DECIMAL(24, 2) AS decline_percent
FROM periods
WHERE prior_spend > 0 AND recent_spend < prior_spend
