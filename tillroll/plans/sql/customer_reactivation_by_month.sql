-- Active and reactivated customers per month: a reactivation is a purchase date 90+ days after the previous one.
WITH d AS (
  SELECT DISTINCT customer_id, CAST(invoice_timestamp AS DATE) AS day
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0
), g AS (
  SELECT customer_id, day, day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM d
), cm AS (
  SELECT customer_id, strftime(day, '%Y-%m') AS year_month, MAX(CASE WHEN gap >= 90 THEN gap END) AS dormant
  FROM g GROUP BY ALL
), m AS (
  SELECT year_month, COUNT(*) AS active_customers, COUNT(dormant) AS reactivated_customers, CAST(SUM(dormant) AS HUGEINT) AS dormant_sum
  FROM cm GROUP BY year_month
)
SELECT year_month, active_customers, reactivated_customers,
       CAST(CAST((2 * CAST(reactivated_customers AS HUGEINT) * 10000 + active_customers) // (2 * active_customers) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS reactivated_share_pct,
       CASE WHEN reactivated_customers > 0 THEN CAST(CAST((2 * dormant_sum * 100 + reactivated_customers) // (2 * reactivated_customers) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS mean_dormant_days
FROM m
