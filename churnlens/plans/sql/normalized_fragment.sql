-- Every raw line with NaN prices as null and the customer number parsed.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
       CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
       CASE WHEN regexp_full_match(CustomerID, '[0-9]+(\.[0-9]*)?')
            THEN CAST(split_part(CustomerID, '.', 1) AS BIGINT) END AS CustomerID,
       Country, source_file, ingest_dt
FROM invoice_lines
