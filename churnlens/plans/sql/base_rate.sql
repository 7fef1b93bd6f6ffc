SELECT count(*) AS n, count(*) FILTER (WHERE churn_60d = 1) AS churned,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE churn_60d = 1) / count(*) END AS base_rate
FROM {customer_snapshot}
