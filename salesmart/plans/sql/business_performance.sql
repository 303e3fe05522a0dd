-- Gold sales KPIs per invoice timestamp and country.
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
business AS (
    SELECT invoice_date AS InvoiceDate, country AS Country,
           sum(quantity * price) AS Revenue,
           CAST(sum(quantity) AS BIGINT) AS SalesVolume,
           count(DISTINCT invoice) AS OrderCount,
           count(DISTINCT customer_id) AS CustomerCount,
           CAST(year(invoice_date) AS INTEGER) AS Year,
           CAST(quarter(invoice_date) AS INTEGER) AS Quarter,
           CAST(month(invoice_date) AS INTEGER) AS Month,
           CAST(dayofweek(invoice_date) + 1 AS INTEGER) AS DayOfWeek,
           sum(quantity * price) / count(DISTINCT invoice) AS AOV
    FROM silver GROUP BY invoice_date, country
)
SELECT * FROM business
