WITH dated AS (
    SELECT customer_id, invoice_date, coalesce(total, 0) AS total,
           date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM invoice JOIN store_customer USING (customer_id)
    WHERE invoice_date IS NOT NULL
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, invoice_date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, sum(total)::DECIMAL(24, 2) AS revenue
    FROM dated GROUP BY ALL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active_customers,
       (100000 * active_customers // cohort_size * 0.001)::DECIMAL(5, 2) AS retention_percent,
       revenue,
       ((1000 * sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::BIGINT
           // cohort_size * 0.001)::DECIMAL(24, 2) AS value_per_customer
FROM cells JOIN sizes USING (cohort_month)
