-- Stock codes seen with two or more distinct descriptions.
SELECT stockcode, COUNT(DISTINCT description) AS variants,
       list_sort(list(DISTINCT description) FILTER (WHERE description IS NOT NULL)) AS descriptions,
       COUNT(*) FILTER (WHERE description IS NULL) AS null_lines
FROM retail_lines GROUP BY stockcode HAVING COUNT(DISTINCT description) >= 2
