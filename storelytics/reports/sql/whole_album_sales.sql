WITH listings AS (
    SELECT album_id, list(track_id ORDER BY track_id) AS listing FROM track GROUP BY ALL
), ordered AS (
    SELECT album_id, list(DISTINCT track_id ORDER BY track_id) AS taken
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN track USING (track_id)
    WHERE quantity > 0
    GROUP BY invoice_id, album_id
)
SELECT album_id, title, len(listing) AS tracks, count(*) AS orders,
       count(*) FILTER (taken = listing) AS whole_album_orders,
       (100000 * whole_album_orders // orders * 0.001)::DECIMAL(5, 2) AS whole_album_percent
FROM album JOIN listings USING (album_id) JOIN ordered USING (album_id)
WHERE len(listing) >= 2
GROUP BY 1, 2, 3
