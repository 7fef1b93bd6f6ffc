SELECT CustomerID, min(CAST(InvoiceDate AS DATE)) AS first_purchase_date,
       max(CAST(InvoiceDate AS DATE)) AS last_purchase_date, count(*) AS lines,
       count(DISTINCT InvoiceNo) AS invoices, sum(line_amount) AS spend
FROM {clean_lines} GROUP BY CustomerID
