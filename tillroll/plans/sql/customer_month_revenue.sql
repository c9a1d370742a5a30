-- Rounded revenue per customer, country and month.
SELECT customer_id, country, strftime(invoice_timestamp, '%Y-%m') AS year_month,
       CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS total_revenue
FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0
GROUP BY ALL
