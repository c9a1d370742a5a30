-- Every country with orders, revenue and revenue per order, ranked by that value and by orders.
WITH c AS (
  SELECT country, COUNT(DISTINCT invoice) AS total_orders, SUM(quantity * price_numeric) AS rev
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY country
), s AS (SELECT *, CAST(rev * 1000 AS HUGEINT) AS r FROM c),
v AS (
  SELECT country, total_orders, CAST(ROUND(rev, 2) AS DECIMAL(18,2)) AS total_revenue,
         CASE WHEN total_orders > 0 THEN CAST(CAST(sign(r) * ((2 * abs(r) * 100 + total_orders * 1000) // (2 * total_orders * 1000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS average_order_value
  FROM s
)
SELECT country, total_orders, total_revenue, average_order_value,
       RANK() OVER (ORDER BY average_order_value DESC NULLS FIRST) AS aov_rank,
       RANK() OVER (ORDER BY total_orders DESC) AS orders_rank
FROM v
