-- Quality metrics of the raw bronze lines over all ten columns.
WITH groups AS (SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, source_file, loaded_at, count(*) AS n FROM invoice_lines GROUP BY ALL)
SELECT 'bronze' AS table_name, 'row_count' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS value FROM groups
UNION ALL SELECT 'bronze', 'duplicate_groups', NULL, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) FROM groups
UNION ALL SELECT 'bronze', 'duplicate_excess', NULL, CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM groups
UNION ALL SELECT 'bronze', 'null_key_count', 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'bronze', 'null_count', 'invoice', CAST(count(*) FILTER (WHERE invoice IS NULL) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'bronze', 'null_count', 'stock_code', CAST(count(*) FILTER (WHERE stock_code IS NULL) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'bronze', 'null_count', 'description', CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'bronze', 'null_count', 'quantity', CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'bronze', 'null_count', 'invoice_date', CAST(count(*) FILTER (WHERE invoice_date IS NULL) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'bronze', 'null_count', 'price', CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'bronze', 'null_count', 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'bronze', 'null_count', 'country', CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'bronze', 'null_count', 'source_file', CAST(count(*) FILTER (WHERE source_file IS NULL) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'bronze', 'null_count', 'loaded_at', CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'bronze', 'negative_count', 'quantity', CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) FROM invoice_lines
