-- Unbroken runs of days on which most lines of a product have the same price.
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
prices AS (
    SELECT stock_code, CAST(invoice_date AS DATE) AS day, price, count(*) AS n
    FROM silver WHERE invoice_date IS NOT NULL AND price > 0 AND NOT isnan(price) GROUP BY ALL
),
daily AS (SELECT * FROM prices QUALIFY row_number() OVER (PARTITION BY stock_code, day ORDER BY n DESC, price) = 1),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY day) - row_number() OVER (PARTITION BY stock_code, price ORDER BY day) AS island FROM daily
),
runs AS (SELECT stock_code, price, min(day) AS valid_from, count(*) AS sale_days FROM islands GROUP BY stock_code, price, island)
SELECT stock_code, valid_from, CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, price, lag(price) OVER w AS previous_price, sale_days
FROM runs WINDOW w AS (PARTITION BY stock_code ORDER BY valid_from)
