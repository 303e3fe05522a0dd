-- Per export file: total, late and unparsed lines and the worst delay in days.
WITH parsed AS (
    SELECT source_file,
           date_diff('day', CAST(CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS DATE), CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS delay
    FROM invoice_lines
)
SELECT source_file, CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(*) FILTER (WHERE delay > 1) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE delay IS NULL) AS BIGINT) AS unparsed_lines,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM parsed GROUP BY source_file
