-- Snapshot with tie-averaged percentile ranks and the rule score formed exactly:
-- a = 2 * (rows below) + (ties) + 1, pct = a / 2n, score = (2 a_r - a_f - a_m + 4 n) / 8 n.
WITH s AS (SELECT * FROM {customer_snapshot}),
r AS (
    SELECT *,
           2 * (rank() OVER (ORDER BY recency_days) - 1) + count(*) OVER (PARTITION BY recency_days) + 1 AS a_r,
           2 * (rank() OVER (ORDER BY frequency_180d) - 1) + count(*) OVER (PARTITION BY frequency_180d) + 1 AS a_f,
           2 * (rank() OVER (ORDER BY monetary_180d) - 1) + count(*) OVER (PARTITION BY monetary_180d) + 1 AS a_m,
           count(*) OVER () AS n
    FROM s
)
SELECT *, a_r / (2.0 * n) AS recency_pct, a_f / (2.0 * n) AS frequency_pct, a_m / (2.0 * n) AS monetary_pct,
       CAST(2 * a_r - a_f - a_m + 4 * n AS DOUBLE) / CAST(8 * n AS DOUBLE) AS risk_score
FROM r
