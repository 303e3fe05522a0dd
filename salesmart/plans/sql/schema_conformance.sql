-- Landed bronze columns and types against the expected bronze layout.
WITH expected(column_name, expected_type, ord) AS (
    VALUES ('invoice', 'string', 1), ('stock_code', 'string', 2), ('description', 'string', 3),
           ('quantity', 'int', 4), ('invoice_date', 'string', 5), ('price', 'double', 6),
           ('customer_id', 'double', 7), ('country', 'string', 8), ('source_file', 'string', 9),
           ('loaded_at', 'timestamp', 10)
),
actual AS (
    SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                    WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                    WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'DATE' THEN 'date' ELSE lower(column_type) END AS actual_type FROM (DESCRIBE invoice_lines)
)
SELECT coalesce(e.column_name, a.column_name) AS column_name, e.expected_type, a.actual_type,
       CASE WHEN e.column_name IS NULL THEN 'extra' WHEN a.column_name IS NULL THEN 'missing'
            WHEN e.expected_type = a.actual_type THEN 'ok' ELSE 'type_changed' END AS status
FROM expected e FULL OUTER JOIN actual a ON lower(e.column_name) = lower(a.column_name)
