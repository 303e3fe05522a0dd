-- Gold audit: rows, NULLs per column, excess repeats and non-positive AOV of three tables.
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
per_customer AS (
    SELECT customer_id, max(invoice_date) AS last_purchase, count(*) AS frequency,
           sum(quantity * price) AS monetary
    FROM silver GROUP BY customer_id
),
rfm AS (
    SELECT customer_id,
           CAST(date_diff('day', CAST(last_purchase AS DATE),
                (SELECT CAST(max(invoice_date) AS DATE) FROM silver)) AS INTEGER) AS recency,
           CAST(frequency AS BIGINT) AS frequency, monetary
    FROM per_customer
),
customers AS (
    SELECT customer_id AS CustomerID, recency AS Recency, frequency AS Frequency, monetary AS Monetary,
           CASE WHEN coalesce(stddev_samp(recency) OVER (), 0) = 0 THEN 0.0
                ELSE (recency - avg(recency) OVER ()) / stddev_samp(recency) OVER () END AS Recency_Scaled,
           CASE WHEN coalesce(stddev_samp(frequency) OVER (), 0) = 0 THEN 0.0
                ELSE (frequency - avg(frequency) OVER ()) / stddev_samp(frequency) OVER () END AS Frequency_Scaled,
           CASE WHEN coalesce(stddev_samp(monetary) OVER (), 0) = 0 THEN 0.0
                ELSE (monetary - avg(monetary) OVER ()) / stddev_samp(monetary) OVER () END AS Monetary_Scaled
    FROM rfm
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
),
ranked_descriptions AS (
    SELECT stock_code, description,
           row_number() OVER (PARTITION BY stock_code
                              ORDER BY description IS NULL, length(description) DESC, description) AS rn
    FROM silver
),
products AS (
    SELECT stock_code AS StockCode, description AS Description FROM ranked_descriptions WHERE rn = 1
)
SELECT 'customers' AS table_name, 'row_count' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS value FROM customers
UNION ALL SELECT 'customers', 'null_count', 'CustomerID', CAST(count(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) FROM customers
UNION ALL SELECT 'customers', 'null_count', 'Recency', CAST(count(*) FILTER (WHERE Recency IS NULL) AS BIGINT) FROM customers
UNION ALL SELECT 'customers', 'null_count', 'Frequency', CAST(count(*) FILTER (WHERE Frequency IS NULL) AS BIGINT) FROM customers
UNION ALL SELECT 'customers', 'null_count', 'Monetary', CAST(count(*) FILTER (WHERE Monetary IS NULL) AS BIGINT) FROM customers
UNION ALL SELECT 'customers', 'null_count', 'Recency_Scaled', CAST(count(*) FILTER (WHERE Recency_Scaled IS NULL) AS BIGINT) FROM customers
UNION ALL SELECT 'customers', 'null_count', 'Frequency_Scaled', CAST(count(*) FILTER (WHERE Frequency_Scaled IS NULL) AS BIGINT) FROM customers
UNION ALL SELECT 'customers', 'null_count', 'Monetary_Scaled', CAST(count(*) FILTER (WHERE Monetary_Scaled IS NULL) AS BIGINT) FROM customers
UNION ALL SELECT 'customers', 'duplicate_excess', NULL, CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM customers GROUP BY CustomerID, Recency, Frequency, Monetary, Recency_Scaled, Frequency_Scaled, Monetary_Scaled)
UNION ALL SELECT 'business' AS table_name, 'row_count' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS value FROM business
UNION ALL SELECT 'business', 'null_count', 'InvoiceDate', CAST(count(*) FILTER (WHERE InvoiceDate IS NULL) AS BIGINT) FROM business
UNION ALL SELECT 'business', 'null_count', 'Country', CAST(count(*) FILTER (WHERE Country IS NULL) AS BIGINT) FROM business
UNION ALL SELECT 'business', 'null_count', 'Revenue', CAST(count(*) FILTER (WHERE Revenue IS NULL) AS BIGINT) FROM business
UNION ALL SELECT 'business', 'null_count', 'SalesVolume', CAST(count(*) FILTER (WHERE SalesVolume IS NULL) AS BIGINT) FROM business
UNION ALL SELECT 'business', 'null_count', 'OrderCount', CAST(count(*) FILTER (WHERE OrderCount IS NULL) AS BIGINT) FROM business
UNION ALL SELECT 'business', 'null_count', 'CustomerCount', CAST(count(*) FILTER (WHERE CustomerCount IS NULL) AS BIGINT) FROM business
UNION ALL SELECT 'business', 'null_count', 'Year', CAST(count(*) FILTER (WHERE Year IS NULL) AS BIGINT) FROM business
UNION ALL SELECT 'business', 'null_count', 'Quarter', CAST(count(*) FILTER (WHERE Quarter IS NULL) AS BIGINT) FROM business
UNION ALL SELECT 'business', 'null_count', 'Month', CAST(count(*) FILTER (WHERE Month IS NULL) AS BIGINT) FROM business
UNION ALL SELECT 'business', 'null_count', 'DayOfWeek', CAST(count(*) FILTER (WHERE DayOfWeek IS NULL) AS BIGINT) FROM business
UNION ALL SELECT 'business', 'null_count', 'AOV', CAST(count(*) FILTER (WHERE AOV IS NULL) AS BIGINT) FROM business
UNION ALL SELECT 'business', 'duplicate_excess', NULL, CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM business GROUP BY InvoiceDate, Country, Revenue, SalesVolume, OrderCount, CustomerCount, Year, Quarter, Month, DayOfWeek, AOV)
UNION ALL SELECT 'business', 'non_positive_count', 'AOV', CAST(count(*) FILTER (WHERE AOV <= 0) AS BIGINT) FROM business
UNION ALL SELECT 'products' AS table_name, 'row_count' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS value FROM products
UNION ALL SELECT 'products', 'null_count', 'StockCode', CAST(count(*) FILTER (WHERE StockCode IS NULL) AS BIGINT) FROM products
UNION ALL SELECT 'products', 'null_count', 'Description', CAST(count(*) FILTER (WHERE Description IS NULL) AS BIGINT) FROM products
UNION ALL SELECT 'products', 'duplicate_excess', NULL, CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM products GROUP BY StockCode, Description)
