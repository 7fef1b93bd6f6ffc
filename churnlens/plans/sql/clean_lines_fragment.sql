-- Raw lines that pass every cleaning rule, with typed columns and line_amount.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID,
       Country, source_file, ingest_dt, Quantity * UnitPrice AS line_amount
FROM {normalized}
WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false)
  AND coalesce(Quantity > 0, false)
  AND coalesce(UnitPrice > 0, false)
  AND CustomerID IS NOT NULL
