-- Against the fixed reference date 2012-01-01: size, mean order value (mean of monetary / frequency) and mean day ratio per RFM segment.
-- Each ratio is kept as an integer scaled by 1e14 (half away from zero), as the library keeps 14 decimals.
WITH ref AS (SELECT DATE '2012-01-01' AS d),
m AS (
  SELECT customer_id,
         (SELECT d FROM ref) - MAX(CAST(invoice_timestamp AS DATE)) AS recency,
         COUNT(DISTINCT invoice) AS frequency,
         ROUND(SUM(quantity * price_numeric), 2) AS monetary
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY customer_id
), s AS (
  SELECT *,
         CAST(monetary * 100 AS HUGEINT) AS mm,
         CASE WHEN frequency > 1 THEN CASE WHEN recency >= 0 THEN recency // (frequency - 1) ELSE -((-recency) // (frequency - 1)) END END AS days,
         NTILE(4) OVER (ORDER BY recency DESC, customer_id) AS r,
         NTILE(4) OVER (ORDER BY frequency, customer_id) AS f,
         NTILE(4) OVER (ORDER BY monetary NULLS LAST, customer_id) AS mq
  FROM m
), g AS (
  SELECT CASE WHEN r >= 4 AND f >= 4 AND mq >= 4 THEN 'Champions'
              WHEN r <= 2 AND mq >= 4 THEN 'At Risk High Value'
              WHEN f >= 4 AND mq >= 4 THEN 'Loyal'
              WHEN r <= 2 THEN 'Churn Risk'
              ELSE 'Needs Attention' END AS segment,
         CASE WHEN mm IS NOT NULL THEN sign(mm) * ((2 * abs(mm) * CAST(1000000000000 AS HUGEINT) + frequency) // (2 * frequency)) END AS ratio_e14,
         CAST(days AS HUGEINT) AS days
  FROM s
), a AS (
  SELECT segment, COUNT(*) AS total_customers,
         SUM(ratio_e14) AS rs, CAST(COUNT(ratio_e14) AS HUGEINT) AS rn,
         SUM(days) AS ds, CAST(COUNT(days) AS HUGEINT) AS dn
  FROM g GROUP BY segment
)
SELECT segment, total_customers,
       CASE WHEN rn > 0 THEN CAST(CAST(sign(rs) * ((2 * abs(rs) + rn * CAST(1000000000000 AS HUGEINT)) // (2 * rn * CAST(1000000000000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_order_value,
       CASE WHEN dn > 0 THEN CAST(CAST(sign(ds) * ((2 * abs(ds) * 100 + dn) // (2 * dn)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_days_between_purchases
FROM a
