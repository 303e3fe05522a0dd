-- Monthly revenue per country with the previous calendar month and the change.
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
monthly AS (
    SELECT country, CAST(date_trunc('month', invoice_date) AS DATE) AS month, sum(quantity * price) AS revenue
    FROM silver WHERE invoice_date IS NOT NULL GROUP BY ALL
)
SELECT m.country, CAST(year(m.month) AS INTEGER) AS year, CAST(month(m.month) AS INTEGER) AS month, m.revenue,
       p.revenue AS previous_revenue,
       CASE WHEN p.revenue <> 0 THEN (m.revenue - p.revenue) / p.revenue END AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.country IS NOT DISTINCT FROM m.country AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
