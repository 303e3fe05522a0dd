-- The twenty codes with the highest revenue.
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
per_code AS (SELECT stock_code, sum(quantity * price) AS revenue, CAST(sum(quantity) AS BIGINT) AS sales_volume FROM silver GROUP BY stock_code),
ranked AS (SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, stock_code) AS rank, * FROM per_code)
SELECT CAST(rank AS INTEGER) AS rank, r.stock_code, p.Description AS description, revenue, sales_volume
FROM ranked r JOIN products p ON p.StockCode = r.stock_code WHERE rank <= 20
