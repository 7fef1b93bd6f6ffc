WITH n AS (
    SELECT CASE WHEN coalesce(starts_with(InvoiceNo, 'C'), false) THEN 1
                WHEN NOT coalesce(Quantity > 0, false) THEN 2
                WHEN NOT coalesce(UnitPrice > 0, false) THEN 3
                WHEN CustomerID IS NULL THEN 4 ELSE 0 END AS step
    FROM {normalized}
), c AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE step = 1) AS s1, count(*) FILTER (WHERE step = 2) AS s2,
           count(*) FILTER (WHERE step = 3) AS s3, count(*) FILTER (WHERE step = 4) AS s4
    FROM n
)
SELECT 0 AS step, 'raw' AS rule, total AS rows_in, 0 AS dropped, total AS rows_out FROM c
UNION ALL SELECT 1, 'cancellation', total, s1, total - s1 FROM c
UNION ALL SELECT 2, 'quantity_not_positive', total - s1, s2, total - s1 - s2 FROM c
UNION ALL SELECT 3, 'price_not_positive', total - s1 - s2, s3, total - s1 - s2 - s3 FROM c
UNION ALL SELECT 4, 'no_customer', total - s1 - s2 - s3, s4, total - s1 - s2 - s3 - s4 FROM c
