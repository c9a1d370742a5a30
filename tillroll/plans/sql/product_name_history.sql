WITH named AS (
    SELECT stockcode, invoice_timestamp, upper(regexp_replace(trim(description, ' '), ' +', ' ', 'g')) AS name
    FROM retail_lines
    WHERE customer_id IS NOT NULL AND quantity > 0 AND trim(description, ' ') <> ''
),
in_force AS (SELECT stockcode, invoice_timestamp, min(name) AS name FROM named GROUP BY ALL),
starts AS (
    SELECT * FROM in_force
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY stockcode ORDER BY invoice_timestamp)
)
SELECT stockcode, invoice_timestamp AS valid_from,
       lead(invoice_timestamp) OVER (PARTITION BY stockcode ORDER BY invoice_timestamp) AS valid_to,
       name, lead(invoice_timestamp) OVER (PARTITION BY stockcode ORDER BY invoice_timestamp) IS NULL AS is_current
FROM starts
