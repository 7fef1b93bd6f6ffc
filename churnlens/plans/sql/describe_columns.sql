WITH t AS (
    SELECT 'Quantity' AS column_name, CAST(Quantity AS DOUBLE) AS v FROM invoice_lines WHERE Quantity IS NOT NULL
    UNION ALL SELECT 'UnitPrice', UnitPrice FROM invoice_lines WHERE UnitPrice IS NOT NULL AND NOT isnan(UnitPrice)
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM t GROUP BY column_name
