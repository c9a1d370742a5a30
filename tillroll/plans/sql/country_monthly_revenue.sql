-- Orders and revenue per country and month with change from the country's previous active month.
WITH m AS (
  SELECT country, strftime(invoice_timestamp, '%Y-%m') AS year_month, COUNT(DISTINCT invoice) AS total_orders,
         CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS total_revenue
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY ALL
), l AS (SELECT *, LAG(total_revenue) OVER (PARTITION BY country ORDER BY year_month) AS prev_revenue FROM m),
s AS (SELECT *, CAST((total_revenue - prev_revenue) * 100 AS HUGEINT) AS num, CAST(prev_revenue * 100 AS HUGEINT) AS den FROM l)
SELECT country, year_month, total_orders, total_revenue, prev_revenue,
       CASE WHEN den <> 0 THEN CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) * 10000 + abs(den)) // (2 * abs(den))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS mom_pct
FROM s
