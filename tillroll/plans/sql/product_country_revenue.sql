-- Total and bulk revenue per stock code, description and country.
SELECT stockcode, description, country,
       CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS total_revenue,
       CAST(ROUND(SUM(quantity * price_numeric) FILTER (WHERE quantity > 10), 2) AS DECIMAL(18,2)) AS bulk_revenue
FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0
GROUP BY ALL
