WITH visits AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS visited
    FROM invoice JOIN store_customer USING (customer_id)
), looking_back AS (
    SELECT month_start, customer_id, list(date_diff('month', visited, month_start)) AS ages
    FROM (SELECT DISTINCT visited AS month_start FROM visits) JOIN visits ON visited <= month_start
    GROUP BY ALL
)
SELECT month_start, count(*) AS buyers_to_date,
       count(*) FILTER (ages = [0]) AS new_buyers,
       count(*) FILTER (list_min(ages) >= 3) AS churned_buyers,
       count(*) FILTER (list_min(ages) = 0 AND list_sort(ages)[2] > 3) AS won_back,
       (100000 * churned_buyers // buyers_to_date * 0.001)::DECIMAL(5, 2) AS churn_rate_percent
FROM looking_back
GROUP BY month_start
