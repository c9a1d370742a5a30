-- Gaps of 30 days or more after a purchase, over history, valid export rows and the first delivery of each feed event.
WITH t AS (
  SELECT source_file, line_no,
         nullif(trim(invoice), '') AS inv, nullif(trim(stock_code), '') AS code,
         nullif(trim(description), '') AS descr, nullif(trim(quantity), '') AS q,
         nullif(trim(invoice_date), '') AS dt, nullif(trim(price), '') AS p,
         nullif(trim(customer_id), '') AS cust, nullif(trim(country), '') AS ctry
  FROM (SELECT DISTINCT * FROM extract_rows)
), p AS (
  SELECT *,
         CASE WHEN regexp_full_match(q, '-?[0-9]+') THEN try_cast(q AS INTEGER) END AS qty,
         CASE WHEN regexp_full_match(dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN
           try_strptime(printf('%04d-%02d-%02d %02d:%02d',
                               CAST(regexp_extract(dt, '^[0-9]+/[0-9]+/([0-9]+)', 1) AS INTEGER),
                               CAST(regexp_extract(dt, '^([0-9]+)', 1) AS INTEGER),
                               CAST(regexp_extract(dt, '^[0-9]+/([0-9]+)', 1) AS INTEGER),
                               CAST(regexp_extract(dt, ' ([0-9]+):', 1) AS INTEGER),
                               CAST(regexp_extract(dt, ':([0-9]+)$', 1) AS INTEGER)), '%Y-%m-%d %H:%M') END AS ts,
         CASE WHEN regexp_full_match(p, '-?[0-9]+(\.[0-9]{1,3})?') THEN try_cast(p AS DECIMAL(12,3)) END AS price_numeric
  FROM t
), r AS (
  SELECT *, CASE WHEN inv = 'Invoice' THEN 'header'
                 WHEN inv IS NULL OR code IS NULL THEN 'missing_field'
                 WHEN qty IS NULL THEN 'bad_quantity'
                 WHEN ts IS NULL THEN 'bad_date'
                 WHEN price_numeric IS NULL THEN 'bad_price' END AS reason
  FROM p
), c AS (
  SELECT customer_id, quantity, invoice_timestamp AS t FROM retail_lines
  UNION ALL
  SELECT regexp_replace(cust, '\.0$', ''), qty, CAST(ts AS TIMESTAMP) FROM r WHERE reason IS NULL
  UNION ALL
  SELECT customer_id, quantity, invoice_timestamp FROM (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingest_time, invoice NULLS FIRST, stockcode NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST, invoice_timestamp NULLS FIRST, price_numeric NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS rn FROM line_feed) WHERE rn = 1))
), s AS (
  SELECT customer_id, t, lead(t) OVER (PARTITION BY customer_id ORDER BY t) AS next_purchase
  FROM (SELECT DISTINCT customer_id, t FROM c WHERE customer_id IS NOT NULL AND quantity > 0)
)
SELECT customer_id, t AS last_purchase, t + INTERVAL 30 DAY AS alert_time, next_purchase
FROM s
WHERE t + INTERVAL 30 DAY <= (SELECT max(t) FROM c) AND (next_purchase IS NULL OR next_purchase >= t + INTERVAL 30 DAY)
