WITH records(table_name, key, content) AS (
    SELECT 'store_customer', customer_id,
           [first_name, last_name, country, company, state, postal_code, phone, fax]
    FROM store_customer
    UNION ALL
    SELECT 'invoice', invoice_id,
           [customer_id::TEXT, invoice_date::TEXT, billing_country, billing_state, billing_city,
            total::TEXT]
    FROM invoice
    UNION ALL
    SELECT 'invoice_line', invoice_line_id,
           [invoice_id::TEXT, track_id::TEXT, unit_price::TEXT, quantity::TEXT]
    FROM invoice_line
    UNION ALL SELECT 'track', track_id, [name, album_id::TEXT, genre_id::TEXT, composer] FROM track
    UNION ALL SELECT 'genre', genre_id, [name] FROM genre
    UNION ALL SELECT 'album', album_id, [title, artist_id::TEXT] FROM album
    UNION ALL SELECT 'artist', artist_id, [name] FROM artist
    UNION ALL SELECT 'employee', employee_id, [name, reports_to::TEXT] FROM employee
), copies(table_name, compared_on, n) AS (
    SELECT table_name, 'key', count(*) FROM records GROUP BY table_name, key
    UNION ALL
    SELECT table_name, 'content', count(*) FROM records GROUP BY table_name, content
    UNION ALL
    -- An empty table is listed too.
    SELECT name, unnest(['key', 'content']), 1
    FROM unnest(['store_customer', 'invoice', 'invoice_line', 'track', 'genre', 'album', 'artist',
                 'employee']) AS tables(name)
)
SELECT table_name, compared_on, count(*) FILTER (n > 1) AS duplicate_keys,
       sum(n - 1)::BIGINT AS surplus_rows
FROM copies
GROUP BY ALL
