SELECT * FROM invoice_lines
ORDER BY ingest_dt NULLS LAST, source_file NULLS LAST, InvoiceNo NULLS LAST, StockCode NULLS LAST,
         InvoiceDate NULLS LAST, Quantity NULLS LAST, UnitPrice NULLS LAST, CustomerID NULLS LAST,
         Description NULLS LAST, Country NULLS LAST
LIMIT 5
