-- Sold and returned units per stock code and the returned share.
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
)
SELECT stock_code,
       CAST(count(*) FILTER (WHERE quantity > 0) AS BIGINT) AS sold_lines,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_units,
       CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS return_lines,
       CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
       coalesce(-sum(quantity * price) FILTER (WHERE quantity < 0), 0.0) AS returned_value,
       CASE WHEN sum(quantity) FILTER (WHERE quantity > 0) <> 0
            THEN CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS DOUBLE)
                 / sum(quantity) FILTER (WHERE quantity > 0) END AS return_rate
FROM prepared
GROUP BY stock_code
HAVING count(*) FILTER (WHERE quantity <> 0) > 0
