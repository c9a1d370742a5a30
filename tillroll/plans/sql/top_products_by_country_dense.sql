-- Top three products by revenue in each country with dense ranks.
WITH p AS (
  SELECT stockcode, description, country, CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS total_revenue
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY ALL
), r AS (SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY country ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS rank FROM p)
SELECT stockcode, description, country, total_revenue, rank FROM r WHERE rank <= 3
