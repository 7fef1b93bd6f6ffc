WITH top AS (SELECT churn_60d FROM {scored} ORDER BY risk_score DESC, CustomerID LIMIT 100)
SELECT 100 AS K, count(*) AS n_taken, count(*) FILTER (WHERE churn_60d = 1) AS churned,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE churn_60d = 1) / count(*) END AS precision
FROM top
