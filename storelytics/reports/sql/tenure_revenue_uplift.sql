WITH buyers AS (
    SELECT (min(invoice_date) <= (SELECT max(invoice_date) - INTERVAL 3 YEAR FROM invoice)) IS TRUE
               AS long_term,
           sum(unit_price * quantity) AS spend
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    GROUP BY customer_id
), means AS (
    SELECT long_term, ((1000 * sum(spend))::BIGINT // count(*) * 0.001)::DECIMAL(24, 2) AS mean
    FROM buyers WHERE spend IS NOT NULL GROUP BY ALL
)
SELECT max(mean) FILTER (long_term) AS long_term_spending,
       max(mean) FILTER (NOT long_term) AS new_spending,
       ((10000000 * (long_term_spending - new_spending))::BIGINT
           // nullif(100 * new_spending, 0)::BIGINT * 0.001)::DECIMAL(24, 2) AS uplift_percent
FROM means
