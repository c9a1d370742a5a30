-- Active customers and retention rate per cohort and observed month offset.
WITH v AS (SELECT customer_id, invoice_timestamp FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0),
f AS (SELECT customer_id, MIN(invoice_timestamp) AS first_ts FROM v GROUP BY customer_id),
a AS (
  SELECT strftime(f.first_ts, '%Y-%m') AS cohort_month,
         CAST(12 * (year(v.invoice_timestamp) - year(f.first_ts)) + (month(v.invoice_timestamp) - month(f.first_ts)) AS INTEGER) AS month_number,
         COUNT(DISTINCT v.customer_id) AS active_customers
  FROM v JOIN f USING (customer_id) GROUP BY ALL
), s AS (SELECT *, CAST(MAX(active_customers) FILTER (WHERE month_number = 0) OVER (PARTITION BY cohort_month) AS HUGEINT) AS size FROM a)
SELECT cohort_month, month_number, active_customers,
       CAST(CAST((2 * CAST(active_customers AS HUGEINT) * 10000 + size) // (2 * size) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS retention_pct
FROM s
