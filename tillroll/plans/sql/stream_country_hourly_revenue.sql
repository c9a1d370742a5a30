-- Lines and revenue per country and one-hour event-time window, every event once.
-- An event's values are those of its earliest delivery (ties broken by the line values, NULL first).
WITH e AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingest_time, invoice NULLS FIRST, stockcode NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST, invoice_timestamp NULLS FIRST, price_numeric NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS rn FROM line_feed) WHERE rn = 1)
SELECT country, date_trunc('hour', invoice_timestamp) AS window_start, COUNT(*) AS lines,
       CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS revenue
FROM e WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY 1, 2
