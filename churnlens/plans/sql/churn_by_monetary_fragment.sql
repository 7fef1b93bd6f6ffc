WITH e AS (SELECT * FROM {spend_deciles}),
s AS (SELECT * FROM {customer_snapshot}),
b AS (
    SELECT s.churn_60d, greatest((SELECT count(*) FROM e WHERE e.edge < s.monetary_180d) - 1, 0) AS bin FROM s
),
bins AS (SELECT lo.k AS bin, lo.edge AS lower, hi.edge AS upper FROM e lo JOIN e hi ON hi.k = lo.k + 1)
SELECT CAST(bins.bin AS INTEGER) AS bin, lower, upper, avg(b.churn_60d) AS churn_rate, count(b.bin) AS n
FROM bins LEFT JOIN b ON b.bin = bins.bin
GROUP BY bins.bin, lower, upper
