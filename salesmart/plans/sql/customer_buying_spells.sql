-- Purchases of a customer with at most 14 days between them form one spell.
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
gaps AS (
    SELECT *, coalesce(invoice_date - lag(invoice_date) OVER w > INTERVAL 14 DAY, TRUE) AS starts
    FROM silver WHERE invoice_date IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date)
),
spelled AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY invoice_date RANGE UNBOUNDED PRECEDING) AS spell FROM gaps
),
spells AS (
    SELECT customer_id, CAST(spell AS INTEGER) AS spell, min(invoice_date) AS started_at, max(invoice_date) AS ended_at,
           count(DISTINCT invoice) AS invoices, sum(quantity * price) AS amount
    FROM spelled GROUP BY ALL
)
SELECT *, CAST(date_diff('day', CAST(lag(ended_at) OVER (PARTITION BY customer_id ORDER BY spell) AS DATE), CAST(started_at AS DATE)) AS INTEGER) AS days_away
FROM spells
