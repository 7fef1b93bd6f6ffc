WITH r AS (
    SELECT churn_60d, (rank() OVER (ORDER BY risk_score) - 1) + (count(*) OVER (PARTITION BY risk_score) + 1) / 2.0 AS rk
    FROM {scored}
), c AS (
    SELECT count(*) FILTER (WHERE churn_60d = 1) AS p, count(*) FILTER (WHERE churn_60d = 0) AS n,
           sum(rk) FILTER (WHERE churn_60d = 1) AS rs
    FROM r
)
SELECT CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2.0) / (p * n) END AS auc,
       p AS positives, n AS negatives
FROM c
