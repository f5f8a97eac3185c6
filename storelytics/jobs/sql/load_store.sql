SELECT 'store_customer' AS table_name, count(*) AS row_count FROM store_customer
UNION ALL SELECT 'invoice', count(*) FROM invoice
UNION ALL SELECT 'invoice_line', count(*) FROM invoice_line
UNION ALL SELECT 'track', count(*) FROM track
UNION ALL SELECT 'genre', count(*) FROM genre
UNION ALL SELECT 'album', count(*) FROM album
UNION ALL SELECT 'artist', count(*) FROM artist
UNION ALL SELECT 'employee', count(*) FROM employee
