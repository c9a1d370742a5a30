-- All lines, valid-sale lines and bulk valid-sale lines.
SELECT COUNT(*) AS total_lines,
       COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND quantity > 0) AS valid_lines,
       COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND quantity > 10) AS bulk_lines
FROM retail_lines
