-- Customer totals over the history plus every distinct feed event.
-- An event's values are those of its earliest delivery (ties broken by the line values, NULL first).
WITH l AS (
  SELECT invoice, quantity, invoice_timestamp, price_numeric, customer_id FROM retail_lines
  UNION ALL
  SELECT invoice, quantity, invoice_timestamp, price_numeric, customer_id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingest_time, invoice NULLS FIRST, stockcode NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST, invoice_timestamp NULLS FIRST, price_numeric NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS rn FROM line_feed) WHERE rn = 1)
)
SELECT customer_id, COUNT(DISTINCT invoice) AS total_orders,
       CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS total_revenue, MAX(invoice_timestamp) AS last_purchase
FROM l WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY customer_id
