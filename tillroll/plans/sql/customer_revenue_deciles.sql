-- Customers ranked by revenue into ten equal-count buckets (1 = top spenders) with revenue shares.
WITH c AS (
  SELECT customer_id, ROUND(SUM(quantity * price_numeric), 2) AS total_revenue
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY customer_id
), d AS (SELECT *, CAST(NTILE(10) OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id) AS INTEGER) AS decile FROM c),
b AS (SELECT decile, COUNT(*) AS customers, SUM(total_revenue) AS rev FROM d GROUP BY decile),
s AS (
  SELECT *, CAST(rev * 100 AS HUGEINT) AS r,
         CAST(SUM(rev) OVER (ORDER BY decile ROWS UNBOUNDED PRECEDING) * 100 AS HUGEINT) AS cr,
         CAST(SUM(rev) OVER () * 100 AS HUGEINT) AS t
  FROM b
)
SELECT decile, customers, CAST(rev AS DECIMAL(18,2)) AS revenue,
       CASE WHEN t <> 0 THEN CAST(CAST(sign(r) * sign(t) * ((2 * abs(r) * 10000 + abs(t)) // (2 * abs(t))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS revenue_share_pct,
       CASE WHEN t <> 0 THEN CAST(CAST(sign(cr) * sign(t) * ((2 * abs(cr) * 10000 + abs(t)) // (2 * abs(t))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS cumulative_share_pct
FROM s
