WITH cols AS (
    SELECT row_number() OVER () AS position, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                WHEN 'DATE' THEN 'date' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE invoice_lines)
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type,
       (SELECT count(*) FROM invoice_lines) AS rows,
       CAST((SELECT count(*) FROM cols) AS INTEGER) AS n_columns
FROM cols
