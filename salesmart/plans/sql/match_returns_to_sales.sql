-- Returned lines with the customer's latest purchase of the product by then.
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
numbered AS (SELECT *, row_number() OVER () AS id FROM prepared WHERE quantity < 0),
matched AS (
    SELECT r.*, s.invoice AS sale_invoice, s.invoice_date AS sold_at,
           row_number() OVER (PARTITION BY r.id ORDER BY s.invoice_date DESC NULLS LAST, s.invoice) AS rn
    FROM numbered r LEFT JOIN silver s
      ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_date <= r.invoice_date
)
SELECT invoice, stock_code, customer_id, invoice_date AS returned_at, CAST(-quantity AS BIGINT) AS units, sale_invoice, sold_at,
       CAST(date_diff('day', CAST(sold_at AS DATE), CAST(invoice_date AS DATE)) AS INTEGER) AS days_kept
FROM matched WHERE rn = 1
