-- Mean monthly revenue per calendar month and its index against the mean month, exact rounding.
WITH m AS (
  SELECT strftime(invoice_timestamp, '%Y-%m') AS year_month,
         CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS total_revenue
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY 1
), c AS (
  SELECT CAST(substr(year_month, 6, 2) AS INTEGER) AS calendar_month, COUNT(*) AS months_observed,
         SUM(total_revenue) AS s, COUNT(total_revenue) AS n
  FROM m GROUP BY 1
), a AS (SELECT SUM(total_revenue) AS all_s, COUNT(total_revenue) AS all_n FROM m),
r AS (
  SELECT c.*, CAST(s * 100 AS HUGEINT) AS s100,
         CAST(s * 100 AS HUGEINT) * all_n * 1000 AS num, CAST(all_s * 100 AS HUGEINT) * n AS den
  FROM c, a
)
SELECT calendar_month, months_observed, CAST(s AS DECIMAL(18,2)) AS total_revenue,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s100) * ((2 * abs(s100) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_monthly_revenue,
       CASE WHEN den <> 0 THEN CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) END AS seasonal_index
FROM r
