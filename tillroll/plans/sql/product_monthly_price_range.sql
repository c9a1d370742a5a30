-- Lowest and highest unit price, distinct prices and lines per stock code and month.
SELECT stockcode, strftime(invoice_timestamp, '%Y-%m') AS year_month, MIN(price_numeric) AS min_price, MAX(price_numeric) AS max_price,
       COUNT(DISTINCT price_numeric) AS price_points, COUNT(*) AS lines
FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND price_numeric IS NOT NULL
GROUP BY ALL
