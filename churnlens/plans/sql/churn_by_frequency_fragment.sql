SELECT frequency_180d, avg(churn_60d) AS churn_rate, count(*) AS n
FROM {customer_snapshot} GROUP BY frequency_180d ORDER BY frequency_180d LIMIT 20
