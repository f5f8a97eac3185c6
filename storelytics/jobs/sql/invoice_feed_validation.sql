WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN invoice_id IS NULL THEN 'missing_id'
                WHEN invoice_date NOT SIMILAR TO '[1-9].{18}'
                  OR strftime(try_cast(invoice_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                     IS DISTINCT FROM invoice_date THEN 'bad_date'
                WHEN total NOT SIMILAR TO '-?\d{1,8}(\.\d\d?)?' THEN 'bad_total'
                ELSE 'ok' END AS status
    FROM invoice_feed
)
SELECT feed_id, invoice_id, customer_id,
       if(status = 'ok', invoice_date, NULL)::TIMESTAMP AS invoice_date,
       if(status = 'ok', total, NULL)::DECIMAL(10, 2) AS total, status
FROM judged
