WITH ordered AS (
    SELECT DISTINCT invoice_id, track_id
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN track USING (track_id)
)
SELECT track_id, companion_id, count(*) AS invoices_together,
       row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, companion_id)
           AS companion_rank
FROM ordered JOIN ordered AS other(invoice_id, companion_id) USING (invoice_id)
WHERE track_id != companion_id
GROUP BY track_id, companion_id HAVING count(*) >= 2
QUALIFY companion_rank <= 3
