-- Column types of the CSV exports inferred from every non-empty value.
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
header AS (
    SELECT unnest(string_split(regexp_replace(line, '\r$', ''), ',')) AS column_name,
           generate_subscripts(string_split(regexp_replace(line, '\r$', ''), ','), 1) AS position
    FROM (SELECT line FROM invoice_csv WHERE line_no = 1 ORDER BY line_id LIMIT 1)
),
vals AS (
    SELECT generate_subscripts(f, 1) AS position, unnest(f) AS v FROM csv_fields
),
checks AS (
    SELECT position, count(*) AS n,
           bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS is_int,
           bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS is_bigint,
           bool_and(regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS is_double,
           bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS is_timestamp
    FROM vals WHERE v IS NOT NULL AND v <> '' GROUP BY position
)
SELECT CAST(h.position AS INTEGER) AS position, h.column_name,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'string' WHEN c.is_int THEN 'int' WHEN c.is_bigint THEN 'bigint'
            WHEN c.is_double THEN 'double' WHEN c.is_timestamp THEN 'timestamp' ELSE 'string' END AS data_type
FROM header h LEFT JOIN checks c USING (position)
