WITH e AS (SELECT * FROM {spend_deciles}),
s AS (SELECT * FROM {customer_snapshot}),
b AS (
    SELECT s.CustomerID, s.monetary_180d,
           CASE WHEN (SELECT max(m1) FROM e) >= 2
                THEN greatest((SELECT count(*) FROM e WHERE e.edge < s.monetary_180d) - 1, 0) END AS bin
    FROM s
)
SELECT b.CustomerID, b.monetary_180d, CAST(b.bin AS INTEGER) AS bin, lo.edge AS lower, hi.edge AS upper
FROM b LEFT JOIN e lo ON lo.k = b.bin LEFT JOIN e hi ON hi.k = b.bin + 1
