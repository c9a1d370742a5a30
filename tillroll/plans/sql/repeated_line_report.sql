-- Lines occurring two or more times with all eight values equal (NULL equal to NULL).
SELECT invoice, stockcode, description, quantity, invoice_timestamp, price_numeric, customer_id, country, COUNT(*) AS copies
FROM retail_lines GROUP BY ALL HAVING COUNT(*) >= 2
