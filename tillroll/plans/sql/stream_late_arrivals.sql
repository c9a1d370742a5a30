-- Events whose earliest arrival is more than 3600 seconds after the invoice time. An event's values are those of its earliest delivery (ties broken by the line values, NULL first).
WITH e AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingest_time, invoice NULLS FIRST, stockcode NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST, invoice_timestamp NULLS FIRST, price_numeric NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS rn FROM line_feed) WHERE rn = 1)),
d AS (SELECT *, epoch_us(ingest_time) - epoch_us(invoice_timestamp) AS us FROM e)
SELECT event_id, invoice, customer_id, invoice_timestamp, ingest_time, CAST(floor(us / 1000000) AS BIGINT) AS delay_seconds
FROM d WHERE us > CAST(3600 AS BIGINT) * 1000000
