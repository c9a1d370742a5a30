-- Units sold and returned per stock code and country with the return rate at 4 decimals.
WITH c AS (
  SELECT stockcode, country,
         CAST(coalesce(SUM(quantity) FILTER (WHERE quantity > 0 AND customer_id IS NOT NULL), 0) AS BIGINT) AS sold_units,
         CAST(coalesce(-SUM(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units
  FROM retail_lines GROUP BY stockcode, country
)
SELECT stockcode, country, sold_units, returned_units,
       CASE WHEN sold_units <> 0 THEN CAST(CAST((2 * CAST(returned_units AS HUGEINT) * 10000 + sold_units) // (2 * CAST(sold_units AS HUGEINT)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS return_rate
FROM c WHERE sold_units > 0 OR returned_units > 0
