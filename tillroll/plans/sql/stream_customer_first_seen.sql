-- Each customer's earliest valid feed purchase, the smallest invoice at that instant, and its month.
-- An event's values are those of its earliest delivery (ties broken by the line values, NULL first).
WITH v AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingest_time, invoice NULLS FIRST, stockcode NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST, invoice_timestamp NULLS FIRST, price_numeric NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS rn FROM line_feed) WHERE rn = 1) WHERE customer_id IS NOT NULL AND quantity > 0),
f AS (SELECT customer_id, MIN(invoice_timestamp) AS first_purchase FROM v GROUP BY customer_id)
SELECT f.customer_id, f.first_purchase, MIN(v.invoice) AS first_invoice, strftime(f.first_purchase, '%Y-%m') AS cohort_month
FROM f JOIN v ON v.customer_id = f.customer_id AND v.invoice_timestamp = f.first_purchase
GROUP BY f.customer_id, f.first_purchase
