-- Monthly customers and revenue of first-month versus returning customers.
WITH v AS (SELECT *, strftime(invoice_timestamp, '%Y-%m') AS ym FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0),
f AS (SELECT customer_id, MIN(ym) AS cohort FROM v GROUP BY customer_id)
SELECT ym AS year_month,
       COUNT(DISTINCT v.customer_id) FILTER (WHERE ym = cohort) AS new_customers,
       COUNT(DISTINCT v.customer_id) FILTER (WHERE ym > cohort) AS returning_customers,
       CAST(ROUND(SUM(quantity * price_numeric) FILTER (WHERE ym = cohort), 2) AS DECIMAL(18,2)) AS new_revenue,
       CAST(ROUND(SUM(quantity * price_numeric) FILTER (WHERE ym > cohort), 2) AS DECIMAL(18,2)) AS returning_revenue
FROM v JOIN f USING (customer_id) GROUP BY ym
