-- Schema profile of the landed bronze table with its total row count.
WITH cols AS (
    SELECT row_number() OVER () AS position, column_name, column_type FROM (DESCRIBE invoice_lines)
)
SELECT CAST(position AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                    WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                    WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'DATE' THEN 'date' ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM invoice_lines) AS row_count
FROM cols
