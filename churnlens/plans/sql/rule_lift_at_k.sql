WITH o AS (
    SELECT churn_60d, row_number() OVER (ORDER BY risk_score DESC, CustomerID) AS pos FROM {scored}
), ks AS (SELECT * FROM (VALUES (100), (200), (500), (1000)) AS t(K)),
base AS (SELECT avg(churn_60d) AS base_rate FROM o)
SELECT CAST(ks.K AS INTEGER) AS K, avg(o.churn_60d) AS precision,
       CASE WHEN base_rate <> 0 THEN avg(o.churn_60d) / base_rate END AS lift, base_rate
FROM ks CROSS JOIN base JOIN o ON o.pos <= ks.K
GROUP BY ks.K, base_rate
