-- Guest versus registered revenue per country over positive-quantity lines.
WITH c AS (
  SELECT country,
         SUM(quantity * price_numeric) FILTER (WHERE customer_id IS NULL) AS g,
         SUM(quantity * price_numeric) FILTER (WHERE customer_id IS NOT NULL) AS r,
         SUM(quantity * price_numeric) AS t,
         COUNT(*) FILTER (WHERE customer_id IS NULL) AS gl
  FROM retail_lines WHERE quantity > 0 GROUP BY country
), s AS (SELECT *, CAST(CASE WHEN gl = 0 THEN 0 ELSE g END * 1000 AS HUGEINT) AS num, CAST(t * 1000 AS HUGEINT) AS den FROM c)
SELECT country, CAST(ROUND(g, 2) AS DECIMAL(18,2)) AS guest_revenue, CAST(ROUND(r, 2) AS DECIMAL(18,2)) AS registered_revenue,
       CASE WHEN den <> 0 THEN CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) * 10000 + abs(den)) // (2 * abs(den))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS guest_pct
FROM s
