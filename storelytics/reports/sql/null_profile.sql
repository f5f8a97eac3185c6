WITH filled AS (
    SELECT 'store_customer' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM store_customer
    UNION ALL BY NAME SELECT 'invoice' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM invoice
    UNION ALL BY NAME
    SELECT 'invoice_line' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM invoice_line
    UNION ALL BY NAME SELECT 'track' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM track
    UNION ALL BY NAME SELECT 'genre' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM genre
    UNION ALL BY NAME SELECT 'album' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM album
    UNION ALL BY NAME SELECT 'artist' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM artist
    UNION ALL BY NAME
    SELECT 'employee' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM employee
)
SELECT table_name, column_name, n AS row_count, n - known AS null_count
FROM filled UNPIVOT (known FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n))))
