SELECT DISTINCT invoice_line_id, invoice_id, track_id, customer_id, invoice_date, billing_country,
       (unit_price * quantity)::DECIMAL(24, 2) AS revenue
FROM invoice_line JOIN invoice USING (invoice_id)
