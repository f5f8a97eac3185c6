WITH waits AS (
    SELECT customer_id,
           invoice_date::DATE
               - lag(invoice_date::DATE) OVER (PARTITION BY customer_id ORDER BY invoice_date)
               AS gap
    FROM invoice JOIN store_customer USING (customer_id)
    WHERE invoice_date IS NOT NULL
)
SELECT customer_id, count(*) AS gap_count,
       ((1000 * sum(gap))::BIGINT // count(*) * 0.001)::DECIMAL(24, 2) AS avg_gap_days,
       median(gap)::DECIMAL(24, 2) AS median_gap_days, max(gap) AS max_gap_days
FROM waits WHERE gap IS NOT NULL
GROUP BY ALL
