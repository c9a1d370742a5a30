-- Revenue quartile per customer (ascending, NULL last, ties by customer_id) and its label.
WITH c AS (
  SELECT customer_id, COUNT(DISTINCT invoice) AS total_orders,
         CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS total_revenue
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY customer_id
), q AS (SELECT *, CAST(NTILE(4) OVER (ORDER BY total_revenue NULLS LAST, customer_id) AS INTEGER) AS quartile FROM c)
SELECT customer_id, total_orders, total_revenue, quartile,
       CASE quartile WHEN 1 THEN 'Churned' WHEN 2 THEN 'At Risk' WHEN 3 THEN 'Loyal' WHEN 4 THEN 'Champion' END AS segment
FROM q
