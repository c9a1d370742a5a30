-- Retention per (first-purchase country, cohort month) and observed month offset.
WITH v AS (SELECT customer_id, invoice_timestamp, country FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0),
f AS (SELECT customer_id, MIN(invoice_timestamp) AS first_ts FROM v GROUP BY customer_id),
fc AS (
  SELECT f.customer_id, f.first_ts, MIN(v.country) AS cohort_country
  FROM f JOIN v ON v.customer_id = f.customer_id AND v.invoice_timestamp = f.first_ts
  GROUP BY f.customer_id, f.first_ts
),
a AS (
  SELECT fc.cohort_country, strftime(fc.first_ts, '%Y-%m') AS cohort_month,
         CAST(12 * (year(v.invoice_timestamp) - year(fc.first_ts)) + (month(v.invoice_timestamp) - month(fc.first_ts)) AS INTEGER) AS month_number,
         COUNT(DISTINCT v.customer_id) AS active_customers
  FROM v JOIN fc USING (customer_id) GROUP BY ALL
), s AS (
  SELECT *, CAST(MAX(active_customers) FILTER (WHERE month_number = 0) OVER (PARTITION BY cohort_country, cohort_month) AS HUGEINT) AS size FROM a
)
SELECT cohort_country, cohort_month, month_number, active_customers,
       CAST(CAST((2 * CAST(active_customers AS HUGEINT) * 10000 + size) // (2 * size) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS retention_pct
FROM s
