-- Rows and countries the bulk concentration report returns at shares 0.20 and 0.40.
WITH p AS (
  SELECT stockcode, description, country,
         ROUND(SUM(quantity * price_numeric), 2) AS total_revenue,
         ROUND(SUM(quantity * price_numeric) FILTER (WHERE quantity > 10), 2) AS bulk_revenue
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY ALL
), k AS (
  SELECT *, SUM(total_revenue) OVER (PARTITION BY country) AS ct,
         DENSE_RANK() OVER (PARTITION BY country ORDER BY bulk_revenue DESC) AS rk
  FROM p WHERE bulk_revenue > 0
), shares AS (SELECT CAST(s AS DECIMAL(3,2)) AS share_above FROM (VALUES (0.20), (0.40)) t(s))
SELECT share_above,
       COUNT(k.stockcode) AS matching_rows,
       COUNT(DISTINCT CASE WHEN k.stockcode IS NOT NULL THEN coalesce(k.country, chr(0) || 'null') END) AS matching_countries
FROM shares LEFT JOIN k ON k.rk = 1 AND k.bulk_revenue > shares.share_above * k.ct
GROUP BY share_above
