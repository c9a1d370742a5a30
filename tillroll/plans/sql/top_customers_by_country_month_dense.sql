-- Top three customers by revenue per country and month, dense ranks.
WITH m AS (
  SELECT customer_id, country, strftime(invoice_timestamp, '%Y-%m') AS year_month,
         CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS total_revenue
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY ALL
), r AS (SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY country, year_month ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank FROM m)
SELECT country, year_month, customer_id, total_revenue, revenue_rank FROM r WHERE revenue_rank <= 3
