WITH e0 AS (SELECT * FROM (VALUES (0, 0.0, 7.0), (1, 7.0, 14.0), (2, 14.0, 30.0), (3, 30.0, 60.0),
                                  (4, 60.0, 90.0), (5, 90.0, 120.0), (6, 120.0, 180.0)) AS t(bin, lo, hi)),
     e AS (SELECT bin, CAST(lo AS DOUBLE) AS lower, CAST(hi AS DOUBLE) AS upper FROM e0)
SELECT CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper, avg(b.churn_60d) AS churn_rate, count(b.bin) AS n
FROM e LEFT JOIN {recency_bins} b ON b.bin = e.bin
GROUP BY e.bin, e.lower, e.upper
