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
)
SELECT customer_id, min(reached) AS master_id, count(*) AS group_size FROM reaches GROUP BY ALL
