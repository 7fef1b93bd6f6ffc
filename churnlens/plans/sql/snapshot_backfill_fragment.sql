-- Snapshots at each month start from 2023-07-01 to 2024-11-01.
WITH d AS (
    SELECT CustomerID, InvoiceNo, CAST(InvoiceDate AS DATE) AS d, line_amount
    FROM {clean_lines} WHERE InvoiceDate IS NOT NULL
), refs AS (
    SELECT CAST(r AS DATE) AS r
    FROM generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2024-11-01', INTERVAL 1 MONTH) AS t(r)
), lb AS (
    SELECT r, CustomerID, max(d) AS last_purchase_date, count(DISTINCT InvoiceNo) AS f,
           CAST(sum(CAST(line_amount AS DECIMAL(38, 18))) AS DOUBLE) AS m, count(DISTINCT d) AS days
    FROM d JOIN refs ON d BETWEEN r - 180 AND r GROUP BY r, CustomerID
), fut AS (
    SELECT DISTINCT r, CustomerID FROM d JOIN refs ON d > r AND d <= r + 60
)
SELECT lb.CustomerID, last_purchase_date, f AS frequency_180d, CAST(m AS DOUBLE) AS monetary_180d,
       days AS days_active_180d, CAST(lb.r - last_purchase_date AS BIGINT) AS recency_days,
       CASE WHEN f = 0 THEN NULL ELSE m / f END AS aov_180d,
       CAST(CASE WHEN fut.CustomerID IS NULL THEN 1 ELSE 0 END AS INTEGER) AS churn_60d,
       lb.r AS reference_date, 180 AS lookback_days, 60 AS horizon_days
FROM lb LEFT JOIN fut ON lb.CustomerID = fut.CustomerID AND lb.r = fut.r
