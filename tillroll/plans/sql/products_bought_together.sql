-- All pairs of codes of every order, counted. Ratios are rounded half up with whole numbers.
WITH held AS (
    SELECT DISTINCT invoice, stockcode FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0
),
orders AS (SELECT count(DISTINCT invoice)::HUGEINT AS n FROM held),
codes AS (SELECT stockcode, count(*)::HUGEINT AS n FROM held GROUP BY stockcode),
pairs AS (
    SELECT a.stockcode, b.stockcode AS other_code, count(*)::HUGEINT AS baskets
    FROM held a JOIN held b ON a.invoice = b.invoice AND a.stockcode <> b.stockcode
    GROUP BY ALL
)
SELECT p.stockcode, p.other_code, p.baskets::BIGINT AS baskets,
       (((2000000 * p.baskets + o.n) // (2 * o.n))::DECIMAL(28, 0) * 0.000001)::DECIMAL(18, 6) AS support,
       (((2000000 * p.baskets + a.n) // (2 * a.n))::DECIMAL(28, 0) * 0.000001)::DECIMAL(18, 6) AS confidence,
       (((2000000 * p.baskets * o.n + a.n * b.n) // (2 * a.n * b.n))::DECIMAL(28, 0) * 0.000001)::DECIMAL(18, 6) AS lift
FROM pairs p JOIN codes a ON a.stockcode = p.stockcode JOIN codes b ON b.stockcode = p.other_code CROSS JOIN orders o
WHERE 100 * p.baskets >= o.n
