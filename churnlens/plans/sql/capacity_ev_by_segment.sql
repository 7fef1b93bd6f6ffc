WITH o AS (
    SELECT value_segment, EV_segmented, row_number() OVER (ORDER BY risk_score DESC, CustomerID) AS pos,
           count(*) OVER () AS n
    FROM {valued}
),
ks AS (SELECT * FROM (VALUES (50), (100), (200), (300), (500), (800), (1000), (1500), (2000)) AS t(K)),
segs AS (SELECT * FROM (VALUES ('low'), ('mid'), ('high')) AS t(value_segment)),
grid AS (SELECT K, value_segment FROM ks CROSS JOIN segs WHERE K <= (SELECT max(n) FROM o))
SELECT CAST(grid.K AS INTEGER) AS K, grid.value_segment, count(o.pos) AS customers,
       coalesce(sum(o.EV_segmented), 0.0) AS cum_EV
FROM grid LEFT JOIN o ON o.value_segment = grid.value_segment AND o.pos <= grid.K
GROUP BY grid.K, grid.value_segment
