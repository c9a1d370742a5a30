-- Buying sessions: a customer's valid events ordered by time, cut where the gap is 30 minutes or more.
-- An event's values are those of its earliest delivery (ties broken by the line values, NULL first).
WITH e AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingest_time, invoice NULLS FIRST, stockcode NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST, invoice_timestamp NULLS FIRST, price_numeric NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS rn FROM line_feed) WHERE rn = 1) WHERE customer_id IS NOT NULL AND quantity > 0),
g AS (
  SELECT *, CASE WHEN LAG(invoice_timestamp) OVER w IS NULL
                   OR invoice_timestamp - LAG(invoice_timestamp) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_timestamp, event_id)
), s AS (SELECT *, SUM(brk) OVER (PARTITION BY customer_id ORDER BY invoice_timestamp, event_id ROWS UNBOUNDED PRECEDING) AS sno FROM g)
SELECT customer_id, MIN(invoice_timestamp) AS session_start, MAX(invoice_timestamp) AS session_end,
       COUNT(DISTINCT invoice) AS invoices, CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS revenue
FROM s GROUP BY customer_id, sno
