WITH links(link, table_name, column_name) AS (
    VALUES (1, 'invoice', 'customer_id'), (2, 'invoice_line', 'invoice_id'),
           (3, 'invoice_line', 'track_id'), (4, 'track', 'album_id'), (5, 'track', 'genre_id'),
           (6, 'album', 'artist_id'), (7, 'employee', 'reports_to')
), children(link, id) AS (
    SELECT 1, customer_id FROM invoice UNION ALL SELECT 2, invoice_id FROM invoice_line
    UNION ALL SELECT 3, track_id FROM invoice_line UNION ALL SELECT 4, album_id FROM track
    UNION ALL SELECT 5, genre_id FROM track UNION ALL SELECT 6, artist_id FROM album
    UNION ALL SELECT 7, reports_to FROM employee
), parents(link, id) AS (
    SELECT 1, customer_id FROM store_customer UNION ALL SELECT 2, invoice_id FROM invoice
    UNION ALL SELECT 3, track_id FROM track UNION ALL SELECT 4, album_id FROM album
    UNION ALL SELECT 5, genre_id FROM genre UNION ALL SELECT 6, artist_id FROM artist
    UNION ALL SELECT 7, employee_id FROM employee
), orphans AS (
    FROM children ANTI JOIN parents USING (link, id) WHERE id IS NOT NULL
), unused AS (
    FROM parents ANTI JOIN children USING (link, id)
)
SELECT table_name, column_name,
       (SELECT count(*) FROM children WHERE link = links.link) AS row_count,
       (SELECT count(*) FROM children WHERE link = links.link AND id IS NULL) AS null_rows,
       (SELECT count(*) FROM orphans WHERE link = links.link) AS orphan_rows,
       (SELECT count(DISTINCT id) FROM orphans WHERE link = links.link) AS orphan_ids,
       (SELECT count(*) FROM unused WHERE link = links.link) AS unused_parents
FROM links
