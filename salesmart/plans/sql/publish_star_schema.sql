-- Silver lines with calendar parts and the catalog's description.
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
catalog AS (
    SELECT stock_code, description FROM silver
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY description IS NULL, length(description) DESC, description) = 1
)
SELECT invoice, invoice_date, CAST(invoice_date AS DATE) AS sales_date, year(invoice_date) AS year, quarter(invoice_date) AS quarter,
       month(invoice_date) AS month, dayofweek(invoice_date) + 1 AS day_of_week, stock_code, catalog.description, customer_id, country,
       quantity, price, quantity * price AS amount
FROM silver JOIN catalog USING (stock_code)
