-- First valid purchase and cohort month per customer.
SELECT customer_id, strftime(MIN(invoice_timestamp), '%Y-%m') AS cohort_month, MIN(invoice_timestamp) AS first_purchase_date
FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0
GROUP BY customer_id
