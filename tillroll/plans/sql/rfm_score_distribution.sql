-- Customers per (r, f, m) score combination with the segment it maps to.
WITH ref AS (SELECT MAX(CAST(invoice_timestamp AS DATE)) AS d FROM retail_lines),
m AS (
  SELECT customer_id,
         (SELECT d FROM ref) - MAX(CAST(invoice_timestamp AS DATE)) AS recency,
         COUNT(DISTINCT invoice) AS frequency,
         ROUND(SUM(quantity * price_numeric), 2) AS monetary
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY customer_id
), s AS (
  SELECT CAST(NTILE(4) OVER (ORDER BY recency DESC, customer_id) AS INTEGER) AS r_score,
         CAST(NTILE(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
         CAST(NTILE(4) OVER (ORDER BY monetary NULLS LAST, customer_id) AS INTEGER) AS m_score
  FROM m
)
SELECT r_score, f_score, m_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score <= 2 AND m_score >= 4 THEN 'At Risk High Value'
            WHEN f_score >= 4 AND m_score >= 4 THEN 'Loyal'
            WHEN r_score <= 2 THEN 'Churn Risk'
            ELSE 'Needs Attention' END AS segment,
       COUNT(*) AS customers
FROM s GROUP BY ALL
