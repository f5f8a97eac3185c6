SELECT *, count(*) AS copies FROM invoice_line GROUP BY ALL
