WITH repairs(table_name, column_name, fill_value) AS (
    VALUES ('store_customer', 'company', 'N/A'), ('store_customer', 'state', 'Unknown'),
           ('store_customer', 'postal_code', '00000'), ('store_customer', 'phone', 'Missing'),
           ('store_customer', 'fax', 'N/A'), ('track', 'composer', 'Unknown'),
           ('employee', 'reports_to', NULL)
), cells(name, stored) AS (
    SELECT unnest(['company', 'state', 'postal_code', 'phone', 'fax']),
           unnest([company, state, postal_code, phone, fax])
    FROM store_customer
    UNION ALL SELECT 'composer', composer FROM track
    UNION ALL SELECT 'reports_to', reports_to::TEXT FROM employee
)
SELECT table_name, column_name, fill_value, count(name) AS row_count,
       count(name) FILTER (stored IS NULL) AS nulls_before,
       count(name) FILTER (coalesce(stored, fill_value) IS NULL) AS nulls_after,
       count(name) FILTER (coalesce(stored, fill_value) = fill_value) AS default_rows
FROM repairs LEFT JOIN cells ON name = column_name
GROUP BY table_name, column_name, fill_value
