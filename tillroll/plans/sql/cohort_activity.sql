-- Every valid line with its customer's cohort month and calendar-month offset.
WITH v AS (SELECT customer_id, invoice_timestamp FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0),
f AS (SELECT customer_id, MIN(invoice_timestamp) AS first_ts FROM v GROUP BY customer_id)
SELECT v.customer_id, strftime(f.first_ts, '%Y-%m') AS cohort_month, v.invoice_timestamp,
       CAST(12 * (year(v.invoice_timestamp) - year(f.first_ts)) + (month(v.invoice_timestamp) - month(f.first_ts)) AS INTEGER) AS month_number
FROM v JOIN f USING (customer_id)
