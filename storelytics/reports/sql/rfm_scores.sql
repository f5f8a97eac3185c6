WITH buyers AS (
    SELECT customer_id,
           (SELECT max(invoice_date)::DATE FROM invoice) - max(invoice_date)::DATE AS recency_days,
           count(*) AS frequency, coalesce(sum(total), 0)::DECIMAL(24, 2) AS monetary
    FROM invoice JOIN store_customer USING (customer_id)
    WHERE invoice_date IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
