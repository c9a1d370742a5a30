-- Invoices, lines and mean lines and units per invoice per country.
WITH c AS (
  SELECT country, COUNT(DISTINCT invoice) AS invoices, COUNT(*) AS lines, CAST(SUM(quantity) AS HUGEINT) AS units
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY country
)
SELECT country, invoices, lines,
       CAST(CAST((2 * CAST(lines AS HUGEINT) * 100 + invoices) // (2 * invoices) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_lines_per_invoice,
       CAST(CAST((2 * units * 100 + invoices) // (2 * invoices) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_units_per_invoice
FROM c
