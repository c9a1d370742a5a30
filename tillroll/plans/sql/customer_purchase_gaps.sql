-- Purchase days, mean gap and largest gap between a customer's distinct purchase dates.
WITH d AS (
  SELECT DISTINCT customer_id, CAST(invoice_timestamp AS DATE) AS day
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0
), g AS (
  SELECT customer_id, day, day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM d
), a AS (
  SELECT customer_id, COUNT(*) AS purchase_days, CAST(MAX(day) - MIN(day) AS HUGEINT) AS span, MAX(gap) AS max_gap
  FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
)
SELECT customer_id, purchase_days,
       CAST(CAST((2 * span * 100 + (purchase_days - 1)) // (2 * (purchase_days - 1)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS mean_gap_days,
       CAST(max_gap AS INTEGER) AS max_gap_days
FROM a
