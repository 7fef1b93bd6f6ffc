WITH c AS (
    SELECT 'InvoiceNo' AS column_name, count(*) FILTER (WHERE InvoiceNo IS NULL) AS m, count(*) AS n FROM invoice_lines
    UNION ALL SELECT 'StockCode', count(*) FILTER (WHERE StockCode IS NULL), count(*) FROM invoice_lines
    UNION ALL SELECT 'Description', count(*) FILTER (WHERE Description IS NULL), count(*) FROM invoice_lines
    UNION ALL SELECT 'Quantity', count(*) FILTER (WHERE Quantity IS NULL), count(*) FROM invoice_lines
    UNION ALL SELECT 'InvoiceDate', count(*) FILTER (WHERE InvoiceDate IS NULL), count(*) FROM invoice_lines
    UNION ALL SELECT 'UnitPrice', count(*) FILTER (WHERE UnitPrice IS NULL OR isnan(UnitPrice)), count(*) FROM invoice_lines
    UNION ALL SELECT 'CustomerID', count(*) FILTER (WHERE CustomerID IS NULL), count(*) FROM invoice_lines
    UNION ALL SELECT 'Country', count(*) FILTER (WHERE Country IS NULL), count(*) FROM invoice_lines
    UNION ALL SELECT 'source_file', count(*) FILTER (WHERE source_file IS NULL), count(*) FROM invoice_lines
    UNION ALL SELECT 'ingest_dt', count(*) FILTER (WHERE ingest_dt IS NULL), count(*) FROM invoice_lines
), r AS (SELECT column_name, m / n AS null_rate FROM c)
SELECT column_name, null_rate,
       CAST(row_number() OVER (ORDER BY null_rate DESC, column_name) AS INTEGER) AS rank
FROM r
QUALIFY rank <= 20
