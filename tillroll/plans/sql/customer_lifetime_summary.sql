-- First and last valid purchase, orders, revenue, cancelled invoices and countries per known customer.
SELECT customer_id,
       MIN(invoice_timestamp) FILTER (WHERE quantity > 0) AS first_purchase,
       MAX(invoice_timestamp) FILTER (WHERE quantity > 0) AS last_purchase,
       COUNT(DISTINCT invoice) FILTER (WHERE quantity > 0) AS total_orders,
       CAST(ROUND(SUM(quantity * price_numeric) FILTER (WHERE quantity > 0), 2) AS DECIMAL(18,2)) AS total_revenue,
       COUNT(DISTINCT invoice) FILTER (WHERE starts_with(invoice, 'C')) AS cancelled_invoices,
       COUNT(DISTINCT country) AS countries
FROM retail_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
