-- Descriptions used by two or more distinct stock codes.
SELECT description, COUNT(DISTINCT stockcode) AS codes, list_sort(list(DISTINCT stockcode)) AS code_list
FROM retail_lines WHERE description IS NOT NULL
GROUP BY description HAVING COUNT(DISTINCT stockcode) >= 2
