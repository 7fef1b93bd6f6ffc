WITH t AS (
    SELECT 'InvoiceNo' AS column_name, InvoiceNo AS v FROM invoice_lines
    UNION ALL SELECT 'StockCode', StockCode FROM invoice_lines
    UNION ALL SELECT 'CustomerID', CustomerID FROM invoice_lines
)
SELECT column_name,
       CASE WHEN v IS NULL THEN 'null' WHEN regexp_full_match(v, '[0-9]+') THEN 'int'
            WHEN regexp_full_match(v, '[0-9]+\.[0-9]+') THEN 'float' ELSE 'str' END AS kind,
       count(*) AS n
FROM t GROUP BY ALL
