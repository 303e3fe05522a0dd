-- Customers scored against the stored segment centres.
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
per_customer AS (
    SELECT customer_id, max(invoice_date) AS last_purchase, count(*) AS frequency,
           sum(quantity * price) AS monetary
    FROM silver GROUP BY customer_id
),
rfm AS (
    SELECT customer_id,
           CAST(date_diff('day', CAST(last_purchase AS DATE),
                (SELECT CAST(max(invoice_date) AS DATE) FROM silver)) AS INTEGER) AS recency,
           CAST(frequency AS BIGINT) AS frequency, monetary
    FROM per_customer
),
complete AS (SELECT * FROM rfm WHERE recency IS NOT NULL AND monetary IS NOT NULL),
points AS (
    SELECT customer_id AS CustomerID,
           CASE WHEN coalesce(stddev_samp(recency) OVER (), 0) = 0 THEN 0.0
                ELSE (recency - avg(recency) OVER ()) / stddev_samp(recency) OVER () END AS Recency_Scaled,
           CASE WHEN coalesce(stddev_samp(frequency) OVER (), 0) = 0 THEN 0.0
                ELSE (frequency - avg(frequency) OVER ()) / stddev_samp(frequency) OVER () END AS Frequency_Scaled,
           CASE WHEN coalesce(stddev_samp(monetary) OVER (), 0) = 0 THEN 0.0
                ELSE (monetary - avg(monetary) OVER ()) / stddev_samp(monetary) OVER () END AS Monetary_Scaled
    FROM complete
),
centres AS (
    SELECT list(cluster_id ORDER BY cluster_id) AS ids,
           list([recency_scaled, frequency_scaled, monetary_scaled] ORDER BY cluster_id) AS xs
    FROM segment_centres
),
scored AS (
    SELECT p.*, (SELECT ids FROM centres) AS ids,
           list_transform((SELECT xs FROM centres),
               lambda c: (p.Recency_Scaled - c[1]) ^ 2 + (p.Frequency_Scaled - c[2]) ^ 2 + (p.Monetary_Scaled - c[3]) ^ 2) AS d
    FROM points p
)
SELECT CustomerID, Recency_Scaled, Frequency_Scaled, Monetary_Scaled,
       ids[list_position(d, list_min(d))] AS cluster_id, sqrt(list_min(d)) AS distance,
       CASE ids[list_position(d, list_min(d))] WHEN 0 THEN 'VIP' WHEN 1 THEN 'Loyal' WHEN 2 THEN 'Potential'
            ELSE 'At Risk' END AS Customer_Segment
FROM scored
