-- Monthly orders and revenue of history and valid export rows, with and without the rows of one export file.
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
), l AS (
  SELECT NULL AS source_file, invoice, quantity, invoice_timestamp, price_numeric, customer_id FROM retail_lines
  UNION ALL
  SELECT source_file, inv, qty, CAST(ts AS TIMESTAMP), price_numeric, regexp_replace(cust, '\.0$', '') FROM r WHERE reason IS NULL
), s AS (
  SELECT *, source_file IS DISTINCT FROM 'export_2012-03_s000.csv' AS stays, quantity * price_numeric AS amount
  FROM l WHERE customer_id IS NOT NULL AND quantity > 0
)
SELECT strftime(invoice_timestamp, '%Y-%m') AS year_month,
       count(DISTINCT invoice) AS orders_before, count(DISTINCT invoice) FILTER (WHERE stays) AS orders_after,
       CAST(round(sum(amount), 2) AS DECIMAL(18,2)) AS revenue_before,
       CAST(round(sum(amount) FILTER (WHERE stays), 2) AS DECIMAL(18,2)) AS revenue_after
FROM s GROUP BY 1
