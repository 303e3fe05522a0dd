-- Codes with several distinct descriptions, the kept one and its lines.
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
ranked_descriptions AS (
    SELECT stock_code, description,
           row_number() OVER (PARTITION BY stock_code
                              ORDER BY description IS NULL, length(description) DESC, description) AS rn
    FROM silver
),
products AS (
    SELECT stock_code AS StockCode, description AS Description FROM ranked_descriptions WHERE rn = 1
),
variants AS (SELECT stock_code, count(DISTINCT description) AS variants FROM silver GROUP BY stock_code)
SELECT v.stock_code, CAST(v.variants AS BIGINT) AS variants, p.Description AS kept,
       CAST((SELECT count(*) FROM silver s WHERE s.stock_code = v.stock_code AND s.description = p.Description) AS BIGINT) AS kept_lines
FROM variants v JOIN products p ON p.StockCode = v.stock_code
WHERE v.variants >= 2
