-- Orders, customers and revenue per calendar day of valid sales.
SELECT CAST(invoice_timestamp AS DATE) AS sale_date, COUNT(DISTINCT invoice) AS invoices, COUNT(DISTINCT customer_id) AS customers,
       CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS revenue
FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0
GROUP BY 1
