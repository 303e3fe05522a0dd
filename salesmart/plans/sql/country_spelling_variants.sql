-- Country spellings that differ only in case or surrounding white space.
WITH spellings AS (
    SELECT country, count(*) AS lines,
           lower(regexp_replace(country, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS folded
    FROM invoice_lines WHERE country IS NOT NULL GROUP BY country
),
counted AS (SELECT *, count(*) OVER (PARTITION BY folded) AS spellings FROM spellings)
SELECT folded, country, CAST(lines AS BIGINT) AS lines FROM counted WHERE spellings >= 2
