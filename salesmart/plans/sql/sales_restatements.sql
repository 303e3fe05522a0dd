-- Sales days whose revenue late lines changed, per load.
WITH lines AS (
    SELECT invoice, quantity, price, customer_id, CAST(min(loaded_at) AT TIME ZONE 'UTC' AS DATE) AS landed_on,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS sales_date
    FROM invoice_lines GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
),
silver AS (
    SELECT *, landed_on - sales_date > 1 AS late FROM lines
    WHERE customer_id IS NOT NULL AND NOT isnan(customer_id) AND invoice IS NOT NULL AND quantity > 0 AND sales_date IS NOT NULL
),
late AS (SELECT landed_on, sales_date, count(*) AS late_lines, count(DISTINCT invoice) AS late_invoices FROM silver WHERE late GROUP BY ALL)
SELECT late.*,
       coalesce((SELECT sum(quantity * price) FROM silver s WHERE s.sales_date = late.sales_date AND s.landed_on < late.landed_on), 0) AS revenue_before,
       (SELECT sum(quantity * price) FROM silver s WHERE s.sales_date = late.sales_date AND s.landed_on <= late.landed_on) AS revenue_after
FROM late
