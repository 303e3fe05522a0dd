-- Silver audit: rows, repeated-row groups, NULL customers, negative quantities.
WITH dedup AS (
    SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
    FROM invoice_lines
),
prepared AS (
    SELECT invoice, stock_code, trim(description, ' ') AS description, quantity,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
           price, customer_id, country
    FROM dedup
    WHERE customer_id IS NOT NULL AND NOT isnan(customer_id) AND invoice IS NOT NULL
),
silver AS (
    SELECT * FROM prepared WHERE quantity > 0
),
groups AS (SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, count(*) AS n
           FROM silver GROUP BY ALL)
SELECT 'silver' AS table_name, 'row_count' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS value FROM groups
UNION ALL SELECT 'silver', 'duplicate_groups', NULL, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) FROM groups
UNION ALL SELECT 'silver', 'null_key_count', 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM silver
UNION ALL SELECT 'silver', 'negative_count', 'quantity', CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) FROM silver
