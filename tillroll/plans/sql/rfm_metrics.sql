-- Recency against the latest date of the whole table, frequency and monetary value per customer.
WITH ref AS (SELECT MAX(CAST(invoice_timestamp AS DATE)) AS d FROM retail_lines)
SELECT customer_id,
       CAST((SELECT d FROM ref) - MAX(CAST(invoice_timestamp AS DATE)) AS INTEGER) AS recency,
       COUNT(DISTINCT invoice) AS frequency,
       CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS monetary
FROM retail_lines
WHERE customer_id IS NOT NULL AND quantity > 0
GROUP BY customer_id
