-- Invoice date texts that the strict rule cannot parse.
SELECT invoice_date, CAST(count(*) AS BIGINT) AS lines, count(DISTINCT invoice) AS invoices
FROM invoice_lines
WHERE (CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END) IS NULL
GROUP BY invoice_date
