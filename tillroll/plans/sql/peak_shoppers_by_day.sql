-- Counts the shoppers at every instant at which their number can change, by comparing it with all visits.
WITH moments AS (
    SELECT DISTINCT customer_id, invoice_timestamp AS s FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0
),
instants AS (
    SELECT s AS moment FROM moments UNION SELECT s + INTERVAL 30 MINUTE FROM moments
    UNION SELECT date_trunc('day', s + INTERVAL 30 MINUTE)::TIMESTAMP FROM moments
),
numbers AS (
    SELECT i.moment, count(DISTINCT m.customer_id) AS n
    FROM instants i LEFT JOIN moments m ON m.s <= i.moment AND i.moment < m.s + INTERVAL 30 MINUTE
    GROUP BY i.moment
),
runs AS (
    SELECT moment, n, sum(changed) OVER (ORDER BY moment) AS run
    FROM (SELECT *, CASE WHEN n IS DISTINCT FROM lag(n) OVER (ORDER BY moment) THEN 1 ELSE 0 END AS changed FROM numbers)
),
ends AS (SELECT run - 1 AS run, min(moment) AS until FROM runs GROUP BY run)
SELECT r.moment::DATE AS shopping_date, r.n AS peak_customers, r.moment AS peak_start, e.until AS peak_end
FROM runs r LEFT JOIN ends e USING (run)
WHERE r.n > 0
QUALIFY row_number() OVER (PARTITION BY r.moment::DATE ORDER BY r.n DESC, r.moment) = 1
