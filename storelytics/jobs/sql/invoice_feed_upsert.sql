WITH newest AS (
    SELECT invoice_id, customer_id, try_cast(feed.invoice_date AS TIMESTAMP) AS invoice_date,
           billing_country, billing_state, billing_city,
           try_cast(feed.total AS DECIMAL(10, 2)) AS total
    FROM invoice_feed AS feed
    WHERE invoice_id IS NOT NULL
      AND (feed.invoice_date SIMILAR TO '[1-9].{18}') IS NOT FALSE
      AND strftime(try_cast(feed.invoice_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
          IS NOT DISTINCT FROM feed.invoice_date
      AND (feed.total SIMILAR TO '-?\d{1,8}(\.\d\d?)?') IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY feed_id DESC) = 1
)
SELECT *, 'kept' AS action FROM invoice ANTI JOIN newest USING (invoice_id)
UNION ALL SELECT *, 'updated' FROM newest SEMI JOIN invoice USING (invoice_id)
UNION ALL SELECT *, 'inserted' FROM newest ANTI JOIN invoice USING (invoice_id)
