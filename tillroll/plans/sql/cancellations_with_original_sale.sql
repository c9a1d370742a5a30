-- Every cancelled line joined to all earlier sales that are large enough; the latest one is kept.
WITH cancelled AS (
    SELECT row_number() OVER () AS id, *
    FROM retail_lines
    WHERE starts_with(invoice, 'C') AND quantity < 0 AND customer_id IS NOT NULL
)
SELECT c.invoice, c.stockcode, c.customer_id, c.invoice_timestamp, c.quantity,
       s.invoice AS sale_invoice, s.invoice_timestamp AS sale_timestamp,
       CAST(date_diff('day', CAST(s.invoice_timestamp AS DATE), CAST(c.invoice_timestamp AS DATE)) AS INTEGER) AS days_to_cancel
FROM cancelled c
LEFT JOIN retail_lines s
  ON s.customer_id = c.customer_id AND s.stockcode = c.stockcode AND NOT starts_with(s.invoice, 'C')
 AND s.quantity >= -c.quantity AND s.invoice_timestamp <= c.invoice_timestamp
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY s.invoice_timestamp DESC NULLS LAST, s.invoice) = 1
