-- Silver from CSV-landed bronze, quantity text converted leniently.
WITH csv_text AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM invoice_csv
),
csv_fields AS (
    SELECT line_id, file_name, line_no, text,
           list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda t: CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"')
                         THEN replace(t[2:length(t) - 1], '""', '"')
                         WHEN t = '' THEN NULL ELSE t END) AS f
    FROM csv_text
    WHERE line_no <> 1 AND text <> ''
),
csv_bronze AS (
    SELECT f[1] AS invoice, f[2] AS stock_code, f[3] AS description, f[4] AS quantity, f[5] AS invoice_date,
           CASE WHEN regexp_full_match(trim(f[6], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(f[6], ' ') AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(trim(f[7], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(f[7], ' ') AS DOUBLE) END AS customer_id,
           f[8] AS country, file_name AS source_file
    FROM csv_fields
),
csv_dedup AS (
    SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country FROM csv_bronze
),
csv_silver AS (
    SELECT invoice, stock_code, trim(description, ' ') AS description,
           CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trunc(CAST(trim(quantity, ' ') AS DOUBLE)) AS INTEGER) END AS quantity,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
           price, customer_id, country
    FROM csv_dedup
    WHERE customer_id IS NOT NULL AND NOT isnan(customer_id) AND invoice IS NOT NULL
)
SELECT * FROM csv_silver WHERE quantity > 0
