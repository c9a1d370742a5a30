-- Per customer: RFM figures and segment beside the revenue quartile and its label.
WITH ref AS (SELECT MAX(CAST(invoice_timestamp AS DATE)) AS d FROM retail_lines),
m AS (
  SELECT customer_id,
         CAST((SELECT d FROM ref) - MAX(CAST(invoice_timestamp AS DATE)) AS INTEGER) AS recency,
         COUNT(DISTINCT invoice) AS frequency,
         CAST(ROUND(SUM(quantity * price_numeric), 2) AS DECIMAL(18,2)) AS monetary
  FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY customer_id
), s AS (
  SELECT *, NTILE(4) OVER (ORDER BY recency DESC, customer_id) AS r,
         NTILE(4) OVER (ORDER BY frequency, customer_id) AS f,
         NTILE(4) OVER (ORDER BY monetary NULLS LAST, customer_id) AS mq,
         CAST(NTILE(4) OVER (ORDER BY monetary NULLS LAST, customer_id) AS INTEGER) AS quartile
  FROM m
)
SELECT customer_id, recency, frequency, monetary,
       CASE WHEN r >= 4 AND f >= 4 AND mq >= 4 THEN 'Champions'
            WHEN r <= 2 AND mq >= 4 THEN 'At Risk High Value'
            WHEN f >= 4 AND mq >= 4 THEN 'Loyal'
            WHEN r <= 2 THEN 'Churn Risk'
            ELSE 'Needs Attention' END AS rfm_segment,
       quartile,
       CASE quartile WHEN 1 THEN 'Churned' WHEN 2 THEN 'At Risk' WHEN 3 THEN 'Loyal' WHEN 4 THEN 'Champion' END AS quartile_segment
FROM s
