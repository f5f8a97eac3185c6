WITH buyers AS (
    SELECT if(min(invoice_date) <= (SELECT max(invoice_date) - INTERVAL 3 YEAR FROM invoice),
              'Long-Term', 'New') AS customer_type,
           count(*) AS orders, sum(unit_price * quantity) AS spend,
           ((1000 * spend)::BIGINT // orders * 0.001)::DECIMAL(24, 2) AS order_value,
           ((1000 * sum(quantity))::BIGINT // orders * 0.001)::DECIMAL(24, 2) AS basket
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    GROUP BY customer_id
)
SELECT customer_type,
       ((1000 * sum(orders))::BIGINT // count(*) * 0.001)::DECIMAL(24, 2) AS avg_order_count,
       ((1000 * sum(spend))::BIGINT // nullif(count(spend), 0) * 0.001)::DECIMAL(24, 2)
           AS avg_spending,
       ((1000 * sum(order_value))::BIGINT // nullif(count(order_value), 0) * 0.001)::DECIMAL(24, 2)
           AS avg_order_value,
       ((1000 * sum(basket))::BIGINT // nullif(count(basket), 0) * 0.001)::DECIMAL(24, 2)
           AS avg_basket_size
FROM buyers
GROUP BY ALL
