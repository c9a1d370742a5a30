-- RFM metrics, order value at 6 decimals, truncated day ratio and NTILE(4) scores tie-broken by customer_id.
WITH ref AS (SELECT MAX(CAST(invoice_timestamp AS DATE)) AS d FROM retail_lines),
m AS (
  SELECT customer_id,
         CAST((SELECT d FROM ref) - MAX(CAST(invoice_timestamp AS DATE)) AS INTEGER) AS recency,
         COUNT(DISTINCT invoice) AS frequency,
         CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS monetary
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY customer_id
), s AS (SELECT *, CAST(monetary * 100 AS HUGEINT) AS mm FROM m)
SELECT customer_id, recency, frequency, monetary,
       CAST(CAST(sign(mm) * ((2 * abs(mm) * 10000 + frequency) // (2 * frequency)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(24,6)) AS average_order_value,
       CASE WHEN frequency > 1 THEN CAST(CASE WHEN recency >= 0 THEN recency // (frequency - 1) ELSE -((-recency) // (frequency - 1)) END AS INTEGER) END AS avg_days_btw_purchase,
       CAST(NTILE(4) OVER (ORDER BY recency DESC, customer_id) AS INTEGER) AS r_score,
       CAST(NTILE(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(NTILE(4) OVER (ORDER BY monetary NULLS LAST, customer_id) AS INTEGER) AS m_score
FROM s
