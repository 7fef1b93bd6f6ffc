WITH c AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS cancelled,
           count(*) FILTER (WHERE NOT coalesce(Quantity > 0, false)) AS qty,
           count(*) FILTER (WHERE NOT coalesce(UnitPrice > 0 AND NOT isnan(UnitPrice), false)) AS price,
           count(*) FILTER (WHERE CustomerID IS NULL) AS cnull,
           count(*) FILTER (WHERE CustomerID IS NOT NULL
                            AND NOT regexp_full_match(CustomerID, '[0-9]+(\.[0-9]*)?')) AS cbad,
           count(*) FILTER (WHERE InvoiceDate IS NULL) AS dnull
    FROM invoice_lines
)
SELECT 'cancelled' AS defect, cancelled AS n, cancelled / total AS rate FROM c
UNION ALL SELECT 'quantity_not_positive', qty, qty / total FROM c
UNION ALL SELECT 'price_not_positive', price, price / total FROM c
UNION ALL SELECT 'customer_null', cnull, cnull / total FROM c
UNION ALL SELECT 'customer_unparseable', cbad, cbad / total FROM c
UNION ALL SELECT 'date_null', dnull, dnull / total FROM c
