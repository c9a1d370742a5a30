-- Cancelled invoices, lines and value per month, any customer.
SELECT strftime(invoice_timestamp, '%Y-%m') AS year_month, COUNT(DISTINCT invoice) AS cancelled_invoices, COUNT(*) AS cancelled_lines,
       CAST(ROUND(-SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS cancelled_value
FROM retail_lines WHERE starts_with(invoice, 'C')
GROUP BY 1
