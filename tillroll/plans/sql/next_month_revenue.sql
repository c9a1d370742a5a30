-- Monthly orders and revenue beside the next row's revenue.
WITH m AS (
  SELECT strftime(invoice_timestamp, '%Y-%m') AS year_month, COUNT(DISTINCT invoice) AS total_orders,
         CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS total_revenue
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY 1
)
SELECT year_month, total_orders, total_revenue, LEAD(total_revenue) OVER (ORDER BY year_month) AS next_revenue FROM m
