WITH spenders AS (
    SELECT country, coalesce(sum(total), 0) AS spend,
           10 * (rank() OVER (ORDER BY coalesce(sum(total), 0) DESC) - 1) < count(*) OVER () AS high
    FROM invoice JOIN store_customer USING (customer_id)
    GROUP BY customer_id, country
)
SELECT country, count(*) AS buyers, count(*) FILTER (high) AS high_spenders,
       coalesce(sum(spend) FILTER (high), 0)::DECIMAL(24, 2) AS high_spender_revenue,
       (100000 * high_spenders // (SELECT count(*) FROM spenders WHERE high)
           * 0.001)::DECIMAL(5, 2) AS share_percent
FROM spenders
GROUP BY country
