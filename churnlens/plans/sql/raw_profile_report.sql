WITH t AS (
    SELECT 'InvoiceNo' AS column_name, 'string' AS data_type, InvoiceNo AS v, InvoiceNo IS NULL AS miss FROM invoice_lines
    UNION ALL SELECT 'StockCode', 'string', StockCode, StockCode IS NULL FROM invoice_lines
    UNION ALL SELECT 'Description', 'string', Description, Description IS NULL FROM invoice_lines
    UNION ALL SELECT 'Quantity', 'bigint', NULL, Quantity IS NULL FROM invoice_lines
    UNION ALL SELECT 'InvoiceDate', 'timestamp_ntz', NULL, InvoiceDate IS NULL FROM invoice_lines
    UNION ALL SELECT 'UnitPrice', 'double', NULL, UnitPrice IS NULL OR isnan(UnitPrice) FROM invoice_lines
    UNION ALL SELECT 'CustomerID', 'string', CustomerID, CustomerID IS NULL FROM invoice_lines
    UNION ALL SELECT 'Country', 'string', Country, Country IS NULL FROM invoice_lines
    UNION ALL SELECT 'source_file', 'string', source_file, source_file IS NULL FROM invoice_lines
    UNION ALL SELECT 'ingest_dt', 'date', NULL, ingest_dt IS NULL FROM invoice_lines
)
SELECT column_name, data_type, count(*) AS rows, count(*) FILTER (WHERE miss) AS nulls,
       count(*) FILTER (WHERE miss) / count(*) AS null_rate,
       CASE WHEN data_type = 'string' THEN count(*) FILTER (WHERE regexp_full_match(v, '[0-9]+')) END AS int_like,
       CASE WHEN data_type = 'string' THEN count(*) FILTER (WHERE regexp_full_match(v, '[0-9]+\.[0-9]+')) END AS float_like,
       CASE WHEN data_type = 'string' THEN count(*) FILTER (WHERE v IS NOT NULL
            AND NOT regexp_full_match(v, '[0-9]+') AND NOT regexp_full_match(v, '[0-9]+\.[0-9]+')) END AS text_like
FROM t GROUP BY column_name, data_type
