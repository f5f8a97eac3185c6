WITH held AS (
    SELECT invoice_id FROM invoice
    WHERE date_trunc('month', invoice_date)
        = (SELECT date_trunc('month', max(invoice_date)) FROM invoice)
), sales AS (
    SELECT invoice_id, invoice_line_id, unit_price * quantity, track_id, t.name, g.name, r.name
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track t USING (track_id) JOIN genre g USING (genre_id)
    JOIN album USING (album_id) JOIN artist r USING (artist_id)
    WHERE country = 'USA'
), cells(object_name, cells, filled, is_held) AS (
    SELECT 'store_customer', [UNPACK(COLUMNS(*)::TEXT)],
           5 - list_count([company, state, postal_code, phone, fax]), false FROM store_customer
    UNION ALL SELECT 'track', [UNPACK(COLUMNS(*)::TEXT)], (composer IS NULL)::INT, false FROM track
    UNION ALL SELECT 'invoice', [UNPACK(COLUMNS(*)::TEXT)], 0, false FROM invoice
    UNION ALL SELECT 'genre', [UNPACK(COLUMNS(*)::TEXT)], 0, false FROM genre
    UNION ALL SELECT 'album', [UNPACK(COLUMNS(*)::TEXT)], 0, false FROM album
    UNION ALL SELECT 'artist', [UNPACK(COLUMNS(*)::TEXT)], 0, false FROM artist
    UNION ALL SELECT 'employee', [UNPACK(COLUMNS(*)::TEXT)], 0, false FROM employee
    UNION ALL SELECT 'invoice_line', [UNPACK(COLUMNS(*)::TEXT)], 0, invoice_id IN (FROM held)
    FROM invoice_line
    UNION ALL SELECT 'market_track_sales', [UNPACK(COLUMNS(*)::TEXT)], 0, invoice_id IN (FROM held)
    FROM sales
), counted AS (
    SELECT object_name, len(cells) - list_count(cells) AS nulls, filled, is_held FROM cells
), shapes(object_name, columns_after) AS (
    VALUES ('store_customer', 9), ('invoice', 7), ('invoice_line', 5), ('track', 5), ('genre', 2),
           ('album', 4), ('artist', 2), ('employee', 3), ('market_track_sales', 6)
)
SELECT object_name,
       count(nulls) FILTER (is_held IS NOT TRUE) AS rows_before,
       count(nulls) AS rows_after,
       coalesce(sum(nulls) FILTER (is_held IS NOT TRUE), 0)::BIGINT AS nulls_before,
       coalesce(sum(nulls - filled + (object_name = 'album')::INT), 0)::BIGINT AS nulls_after,
       columns_after,
       count(*) FILTER (filled > 0) AS rows_repaired
FROM shapes LEFT JOIN counted USING (object_name)
GROUP BY ALL
