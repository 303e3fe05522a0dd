-- Products bought on the same invoice in at least 1% of all baskets.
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
baskets AS (SELECT DISTINCT invoice, stock_code FROM silver),
total AS (SELECT count(DISTINCT invoice) AS n FROM silver),
products AS (SELECT stock_code, count(*) AS n FROM baskets GROUP BY stock_code),
pairs AS (
    SELECT a.stock_code AS antecedent, b.stock_code AS consequent, count(*) AS baskets
    FROM baskets a JOIN baskets b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code GROUP BY ALL
)
SELECT antecedent, consequent, baskets, baskets / total.n AS support, baskets / a.n AS confidence, (baskets / a.n) / (b.n / total.n) AS lift
FROM pairs JOIN products a ON a.stock_code = antecedent JOIN products b ON b.stock_code = consequent, total
WHERE baskets / total.n >= 0.01
