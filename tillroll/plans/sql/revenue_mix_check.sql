-- Country revenue mix with a flag that neither part exceeds the total (NULL passes).
WITH m AS (
  SELECT country,
         CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS total_revenue,
         CAST(ROUND(SUM(quantity * price_numeric) FILTER (WHERE quantity > 10), 2) AS DECIMAL(18,2)) AS bulk_revenue,
         CAST(ROUND(SUM(quantity * price_numeric) FILTER (WHERE price_numeric > 5), 2) AS DECIMAL(18,2)) AS premium_revenue
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY country
)
SELECT *, NOT (coalesce(bulk_revenue > total_revenue, false) OR coalesce(premium_revenue > total_revenue, false)) AS mix_ok FROM m
