-- Equal-frequency spend edges j = 0..10 at integer positions, distinct and numbered.
WITH s AS (SELECT * FROM {customer_snapshot}),
x AS (SELECT monetary_180d AS v, row_number() OVER (ORDER BY monetary_180d) - 1 AS i FROM s),
n AS (SELECT count(*) AS n FROM s),
j AS (SELECT range AS j FROM range(0, 11)),
p AS (SELECT j, ((n - 1) * j) // 10 AS lo, (n - 1) * j - 10 * (((n - 1) * j) // 10) AS rem FROM j, n),
e AS (
    SELECT DISTINCT CASE WHEN p.rem = 0 THEN a.v ELSE a.v + (p.rem / 10.0) * (b.v - a.v) END AS edge
    FROM p JOIN x a ON a.i = p.lo LEFT JOIN x b ON b.i = p.lo + 1
)
SELECT edge, row_number() OVER (ORDER BY edge) - 1 AS k, count(*) OVER () AS m1 FROM e
