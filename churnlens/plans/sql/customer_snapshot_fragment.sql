-- Snapshot at the last clean day minus 60: features over [ref-180, ref], churn over (ref, ref+60].
-- Spend is summed exactly (as decimal), so equal spends stay equal whatever the summing order.
WITH d AS (
    SELECT CustomerID, InvoiceNo, CAST(InvoiceDate AS DATE) AS d, line_amount
    FROM {clean_lines} WHERE InvoiceDate IS NOT NULL
), ref AS (SELECT max(d) - 60 AS r FROM d),
lb AS (
    SELECT CustomerID, max(d) AS last_purchase_date, count(DISTINCT InvoiceNo) AS f,
           CAST(sum(CAST(line_amount AS DECIMAL(38, 18))) AS DOUBLE) AS m, count(DISTINCT d) AS days
    FROM d, ref WHERE d BETWEEN r - 180 AND r GROUP BY CustomerID
), fut AS (
    SELECT DISTINCT CustomerID FROM d, ref WHERE d > r AND d <= r + 60
)
SELECT lb.CustomerID, last_purchase_date, f AS frequency_180d, CAST(m AS DOUBLE) AS monetary_180d,
       days AS days_active_180d, CAST(r - last_purchase_date AS BIGINT) AS recency_days,
       CASE WHEN f = 0 THEN NULL ELSE m / f END AS aov_180d,
       CAST(CASE WHEN fut.CustomerID IS NULL THEN 1 ELSE 0 END AS INTEGER) AS churn_60d,
       r AS reference_date, 180 AS lookback_days, 60 AS horizon_days
FROM lb CROSS JOIN ref LEFT JOIN fut ON lb.CustomerID = fut.CustomerID
