-- Orders and rounded revenue per customer over valid sales.
SELECT customer_id,
       COUNT(DISTINCT invoice) AS total_orders,
       CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS total_revenue
FROM retail_lines
WHERE customer_id IS NOT NULL AND quantity > 0
GROUP BY customer_id
