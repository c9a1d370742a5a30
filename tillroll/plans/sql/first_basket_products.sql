-- Products in customers' first baskets (all valid lines at the first instant) and their share of customers.
WITH v AS (SELECT * FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0),
f AS (SELECT customer_id, MIN(invoice_timestamp) AS ts FROM v GROUP BY customer_id),
p AS (
  SELECT v.stockcode, CAST(COUNT(DISTINCT v.customer_id) AS HUGEINT) AS n
  FROM v JOIN f ON v.customer_id = f.customer_id AND v.invoice_timestamp = f.ts GROUP BY v.stockcode
), t AS (SELECT CAST(COUNT(*) AS HUGEINT) AS d FROM f)
SELECT stockcode, CAST(n AS BIGINT) AS first_customers,
       CAST(CAST((2 * n * 10000 + d) // (2 * d) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS share_pct
FROM p, t
