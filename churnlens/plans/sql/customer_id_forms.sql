SELECT CustomerID AS raw_value,
       CASE WHEN regexp_full_match(CustomerID, '[0-9]+(\.[0-9]*)?')
            THEN CAST(split_part(CustomerID, '.', 1) AS BIGINT) END AS parsed,
       count(*) AS lines
FROM invoice_lines GROUP BY CustomerID
