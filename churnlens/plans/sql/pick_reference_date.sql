WITH last AS (SELECT max(CAST(InvoiceDate AS DATE)) AS last_day FROM {clean_lines})
SELECT last_day, last_day - 60 AS reference_date, last_day - 240 AS lookback_start,
       last_day AS label_end
FROM last
