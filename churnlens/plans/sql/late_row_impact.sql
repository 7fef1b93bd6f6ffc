WITH c AS (SELECT * FROM {clean_lines}),
landed AS (
    SELECT CustomerID, InvoiceNo, CAST(InvoiceDate AS DATE) AS d, line_amount
    FROM c WHERE InvoiceDate IS NOT NULL AND ingest_dt <= DATE '2024-10-01'
),
everything AS (
    SELECT CustomerID, InvoiceNo, CAST(InvoiceDate AS DATE) AS d, line_amount FROM c WHERE InvoiceDate IS NOT NULL
),
ref AS (SELECT max(d) - 60 AS r FROM landed),
early AS (
    SELECT CustomerID, count(DISTINCT InvoiceNo) FILTER (WHERE d <= r) AS f,
           CAST(sum(CAST(line_amount AS DECIMAL(38, 18))) FILTER (WHERE d <= r) AS DOUBLE) AS m,
           CASE WHEN count(*) FILTER (WHERE d > r) = 0 THEN 1 ELSE 0 END AS churn
    FROM landed, ref WHERE d BETWEEN r - 180 AND r + 60 GROUP BY CustomerID
    HAVING count(*) FILTER (WHERE d <= r) > 0
),
late AS (
    SELECT CustomerID, count(DISTINCT InvoiceNo) FILTER (WHERE d <= r) AS f,
           CAST(sum(CAST(line_amount AS DECIMAL(38, 18))) FILTER (WHERE d <= r) AS DOUBLE) AS m,
           CASE WHEN count(*) FILTER (WHERE d > r) = 0 THEN 1 ELSE 0 END AS churn
    FROM everything, ref WHERE d BETWEEN r - 180 AND r + 60 GROUP BY CustomerID
    HAVING count(*) FILTER (WHERE d <= r) > 0
)
SELECT coalesce(early.CustomerID, late.CustomerID) AS CustomerID, (SELECT r FROM ref) AS reference_date,
       early.CustomerID IS NOT NULL AS in_landed, late.CustomerID IS NOT NULL AS in_full,
       early.f AS frequency_180d_landed, late.f AS frequency_180d_full,
       early.m AS monetary_180d_landed, late.m AS monetary_180d_full,
       CAST(early.churn AS INTEGER) AS churn_60d_landed, CAST(late.churn AS INTEGER) AS churn_60d_full,
       NOT (early.f IS NOT DISTINCT FROM late.f AND early.m IS NOT DISTINCT FROM late.m
            AND early.churn IS NOT DISTINCT FROM late.churn) AS changed
FROM early FULL OUTER JOIN late ON early.CustomerID = late.CustomerID
