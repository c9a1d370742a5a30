-- The product master over the history plus every distinct feed event.
-- An event's values are those of its earliest delivery (ties broken by the line values, NULL first).
WITH l AS (
  SELECT stockcode, description, invoice_timestamp FROM retail_lines
  UNION ALL
  SELECT stockcode, description, invoice_timestamp FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingest_time, invoice NULLS FIRST, stockcode NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST, invoice_timestamp NULLS FIRST, price_numeric NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS rn FROM line_feed) WHERE rn = 1)
), r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY stockcode ORDER BY invoice_timestamp DESC, description ASC NULLS LAST) AS rn FROM l)
SELECT stockcode, description, CAST(invoice_timestamp AS DATE) AS last_seen_date FROM r WHERE rn = 1
