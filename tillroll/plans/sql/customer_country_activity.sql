-- First and last month, active months and revenue per customer and country.
SELECT customer_id, country,
       MIN(strftime(invoice_timestamp, '%Y-%m')) AS first_month,
       MAX(strftime(invoice_timestamp, '%Y-%m')) AS last_month,
       COUNT(DISTINCT strftime(invoice_timestamp, '%Y-%m')) AS active_months,
       CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS total_revenue
FROM retail_lines
WHERE customer_id IS NOT NULL AND quantity > 0
GROUP BY customer_id, country
