WITH s AS (SELECT * FROM {customer_snapshot}),
t AS (
    SELECT 'recency_days' AS column_name, CAST(recency_days AS DOUBLE) AS v FROM s
    UNION ALL SELECT 'frequency_180d', CAST(frequency_180d AS DOUBLE) FROM s
    UNION ALL SELECT 'monetary_180d', monetary_180d FROM s
    UNION ALL SELECT 'aov_180d', aov_180d FROM s WHERE aov_180d IS NOT NULL
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90,
       quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99, max(v) AS max
FROM t GROUP BY column_name
