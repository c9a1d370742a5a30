-- Valid lines, invoices and revenue by ISO weekday (1 = Monday) and hour.
SELECT CAST(isodow(invoice_timestamp) AS INTEGER) AS weekday, CAST(hour(invoice_timestamp) AS INTEGER) AS hour,
       COUNT(*) AS lines, COUNT(DISTINCT invoice) AS invoices,
       CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS revenue
FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0
GROUP BY 1, 2
