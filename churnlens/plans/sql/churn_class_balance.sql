SELECT churn_60d, count(*) AS n FROM {customer_snapshot} GROUP BY churn_60d
