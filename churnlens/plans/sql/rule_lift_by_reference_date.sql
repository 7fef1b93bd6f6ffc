WITH s AS (SELECT * FROM {snapshot_backfill}),
r AS (
    SELECT *,
           2 * (rank() OVER (PARTITION BY reference_date ORDER BY recency_days) - 1)
             + count(*) OVER (PARTITION BY reference_date, recency_days) + 1 AS a_r,
           2 * (rank() OVER (PARTITION BY reference_date ORDER BY frequency_180d) - 1)
             + count(*) OVER (PARTITION BY reference_date, frequency_180d) + 1 AS a_f,
           2 * (rank() OVER (PARTITION BY reference_date ORDER BY monetary_180d) - 1)
             + count(*) OVER (PARTITION BY reference_date, monetary_180d) + 1 AS a_m,
           count(*) OVER (PARTITION BY reference_date) AS n
    FROM s
),
o AS (
    SELECT reference_date, churn_60d,
           row_number() OVER (PARTITION BY reference_date
                              ORDER BY CAST(2 * a_r - a_f - a_m + 4 * n AS DOUBLE) / CAST(8 * n AS DOUBLE) DESC,
                                       CustomerID) AS pos
    FROM r
),
base AS (SELECT reference_date, avg(churn_60d) AS base_rate FROM s GROUP BY reference_date),
ks AS (SELECT * FROM (VALUES (100), (500)) AS t(K))
SELECT o.reference_date, CAST(ks.K AS INTEGER) AS K, avg(o.churn_60d) AS precision,
       CASE WHEN base_rate <> 0 THEN avg(o.churn_60d) / base_rate END AS lift, base_rate
FROM o JOIN ks ON o.pos <= ks.K JOIN base ON base.reference_date = o.reference_date
GROUP BY o.reference_date, ks.K, base_rate
