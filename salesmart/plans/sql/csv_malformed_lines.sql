-- Data lines of the CSV exports that fail a well-formedness check.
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
checked AS (
    SELECT line_id, file_name, line_no,
           CASE WHEN NOT regexp_full_match(text, '(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?),(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?),(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?),(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?),(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?),(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?),(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?),(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?)') THEN 'field_count'
                WHEN NOT coalesce(regexp_full_match(f[4], '-?[0-9]+'), false) THEN 'bad_quantity'
                WHEN NOT coalesce(regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) THEN 'bad_price'
                WHEN f[7] IS NOT NULL AND f[7] <> '' AND NOT regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_customer'
           END AS reason
    FROM csv_fields
)
SELECT line_id, file_name, line_no, reason FROM checked WHERE reason IS NOT NULL
