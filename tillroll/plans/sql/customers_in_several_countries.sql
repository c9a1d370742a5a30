-- Customers whose valid sales name two or more distinct countries.
SELECT customer_id,
       COUNT(DISTINCT country) AS countries,
       list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS country_list,
       COUNT(DISTINCT invoice) AS total_orders
FROM retail_lines
WHERE customer_id IS NOT NULL AND quantity > 0
GROUP BY customer_id
HAVING COUNT(DISTINCT country) >= 2
