SELECT reference_date, count(*) AS customers, count(*) FILTER (WHERE churn_60d = 1) AS churned,
       count(*) FILTER (WHERE churn_60d = 1) / count(*) AS base_rate,
       avg(recency_days) AS mean_recency_days, avg(frequency_180d) AS mean_frequency_180d,
       avg(monetary_180d) AS mean_monetary_180d
FROM {snapshot_backfill}
GROUP BY reference_date
