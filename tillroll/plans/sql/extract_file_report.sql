-- Per delivered file: rows, distinct lines, loaded, rejected and header lines.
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
),
raw AS (SELECT source_file, COUNT(*) AS n FROM extract_rows GROUP BY source_file)
SELECT r.source_file, CAST(ANY_VALUE(raw.n) AS BIGINT) AS rows, COUNT(*) AS distinct_lines,
       COUNT(*) FILTER (WHERE reason IS NULL) AS loaded, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       COUNT(*) FILTER (WHERE reason = 'header') AS header_lines
FROM r JOIN raw USING (source_file) GROUP BY r.source_file
