-- One row of counts of the data problems in the stored lines.
SELECT COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS guest_lines,
       COUNT(*) FILTER (WHERE quantity < 0) AS negative_quantity_lines,
       COUNT(*) FILTER (WHERE quantity = 0) AS zero_quantity_lines,
       COUNT(*) FILTER (WHERE starts_with(invoice, 'C')) AS cancelled_lines,
       COUNT(*) FILTER (WHERE description IS NULL) AS null_description_lines,
       COUNT(*) FILTER (WHERE price_numeric IS NULL) AS null_price_lines,
       COUNT(*) FILTER (WHERE price_numeric = 0) AS zero_price_lines,
       COUNT(*) FILTER (WHERE price_numeric < 0) AS negative_price_lines,
       COUNT(*) FILTER (WHERE country IS NULL) AS null_country_lines,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM retail_lines)) AS repeated_lines
FROM retail_lines
