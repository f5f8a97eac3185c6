WITH RECURSIVE people AS (
    SELECT customer_id,
           nullif(lower(trim(first_name, ' ')), '') AS given,
           nullif(lower(trim(last_name, ' ')), '') AS family,
           nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS digits,
           nullif(nullif(postal_code, ''), '00000') AS code
    FROM store_customer
), linked AS (
    SELECT one.customer_id, other.customer_id AS other_id
    FROM people AS one JOIN people AS other USING (given, family)
    WHERE one.customer_id != other.customer_id
      AND (one.digits = other.digits OR one.code = other.code)
), reaches(customer_id, reached) AS (
    FROM linked
    UNION
    SELECT reaches.customer_id, other_id FROM reaches JOIN linked ON linked.customer_id = reached
), masters AS (
    SELECT customer_id, min(reached) AS master_id FROM reaches GROUP BY ALL
), contents AS (
    SELECT invoice_id, count(*) AS lines, sum(unit_price * quantity) AS revenue,
           list_sort(list((track_id, unit_price, quantity)::VARCHAR)) AS items
    FROM (SELECT DISTINCT * FROM invoice_line)
    GROUP BY invoice_id
), merged AS (
    SELECT *, coalesce(master_id, customer_id) AS owner,
           if(customer_id IS NULL OR invoice_date IS NULL, invoice_id, NULL) AS apart
    FROM invoice LEFT JOIN masters USING (customer_id) LEFT JOIN contents USING (invoice_id)
)
SELECT invoice_id, owner AS customer_id, merged.customer_id AS former_customer_id,
       count(*) OVER same_order AS times_sent, coalesce(lines, 0) AS line_count,
       revenue::DECIMAL(24, 2) AS line_revenue
FROM merged
WINDOW same_order AS (
    PARTITION BY apart, owner, invoice_date, billing_country, billing_state, billing_city, total,
                 items)
QUALIFY invoice_id = min(invoice_id) OVER same_order
