-- Spend tercile edges j = 0..3 at integer positions, numbered k = j.
WITH s AS (SELECT * FROM {customer_snapshot}),
x AS (SELECT monetary_180d AS v, row_number() OVER (ORDER BY monetary_180d) - 1 AS i FROM s),
n AS (SELECT count(*) AS n FROM s),
j AS (SELECT range AS j FROM range(0, 4)),
p AS (SELECT j, ((n - 1) * j) // 3 AS lo, (n - 1) * j - 3 * (((n - 1) * j) // 3) AS rem FROM j, n)
SELECT CASE WHEN p.rem = 0 THEN a.v ELSE a.v + (p.rem / 3.0) * (b.v - a.v) END AS edge, p.j AS k
FROM p JOIN x a ON a.i = p.lo LEFT JOIN x b ON b.i = p.lo + 1
