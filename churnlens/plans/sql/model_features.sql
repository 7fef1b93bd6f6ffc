SELECT CustomerID, CAST(recency_days AS DOUBLE) AS recency_days, CAST(frequency_180d AS DOUBLE) AS frequency_180d,
       ln(1 + monetary_180d) AS monetary_180d_log, ln(1 + aov_180d) AS aov_180d_log, churn_60d
FROM {customer_snapshot}
WHERE aov_180d IS NOT NULL
