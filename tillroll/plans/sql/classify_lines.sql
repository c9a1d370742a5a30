-- Every line with cancellation, return, guest and valid-sale flags.
SELECT *, starts_with(invoice, 'C') AS is_cancellation, quantity < 0 AS is_return, customer_id IS NULL AS is_guest,
       customer_id IS NOT NULL AND quantity > 0 AS is_valid_sale
FROM retail_lines
