WITH purchases AS (
    SELECT DISTINCT customer_id, invoice_date AS last_purchase
    FROM invoice JOIN store_customer USING (customer_id)
    WHERE invoice_date IS NOT NULL
), silences AS (
    SELECT *, lead(last_purchase) OVER timeline AS returned_at,
           coalesce(returned_at, (SELECT max(invoice_date) FROM invoice)) AS ended_at
    FROM purchases
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY last_purchase)
)
SELECT customer_id, last_purchase, returned_at, ended_at::DATE - last_purchase::DATE AS silent_days
FROM silences
WHERE last_purchase < ended_at - INTERVAL 3 MONTH
