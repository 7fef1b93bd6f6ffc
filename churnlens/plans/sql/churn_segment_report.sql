WITH s AS (SELECT * FROM {customer_snapshot}),
base AS (SELECT avg(churn_60d) AS base_rate FROM s),
rec AS (
    SELECT 'recency' AS dimension, CAST(bin AS BIGINT) AS bin, lower, upper, churn_rate, n
    FROM ({churn_by_recency})
),
freq AS (
    SELECT 'frequency' AS dimension, CAST(frequency_180d AS BIGINT) AS bin, CAST(frequency_180d AS DOUBLE) AS lower,
           CAST(frequency_180d AS DOUBLE) AS upper, churn_rate, n
    FROM ({churn_by_frequency})
),
mon AS (
    SELECT 'monetary' AS dimension, CAST(bin AS BIGINT) AS bin, lower, upper, churn_rate, n
    FROM ({churn_by_monetary})
),
u AS (SELECT * FROM rec UNION ALL SELECT * FROM freq UNION ALL SELECT * FROM mon)
SELECT u.*, base_rate, CASE WHEN base_rate <> 0 THEN churn_rate / base_rate END AS lift
FROM u CROSS JOIN base
