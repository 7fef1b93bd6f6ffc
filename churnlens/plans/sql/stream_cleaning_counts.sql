WITH n AS (
    SELECT ingest_dt,
           CASE WHEN coalesce(starts_with(InvoiceNo, 'C'), false) THEN 1
                WHEN NOT coalesce(Quantity > 0, false) THEN 2
                WHEN NOT coalesce(UnitPrice > 0, false) THEN 3
                WHEN CustomerID IS NULL THEN 4 ELSE 0 END AS step
    FROM {normalized}
)
SELECT ingest_dt, count(*) AS raw_lines,
       count(*) FILTER (WHERE step = 1) AS cancelled,
       count(*) FILTER (WHERE step = 2) AS quantity_not_positive,
       count(*) FILTER (WHERE step = 3) AS price_not_positive,
       count(*) FILTER (WHERE step = 4) AS no_customer,
       count(*) FILTER (WHERE step = 0) AS clean_lines
FROM n GROUP BY ingest_dt
