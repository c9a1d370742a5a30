WITH snapshots AS (SELECT unnest([DATE '2010-12-31', DATE '9999-12-31']) AS until),
metrics AS (
    SELECT s.until, l.customer_id,
           (SELECT max(CAST(invoice_timestamp AS DATE)) FROM retail_lines WHERE CAST(invoice_timestamp AS DATE) <= s.until)
               - max(CAST(l.invoice_timestamp AS DATE)) AS recency,
           count(DISTINCT l.invoice) AS frequency,
           round(sum(l.quantity * l.price_numeric::DECIMAL(28, 3)), 2) AS monetary
    FROM snapshots s JOIN retail_lines l ON CAST(l.invoice_timestamp AS DATE) <= s.until
    WHERE l.customer_id IS NOT NULL AND l.quantity > 0
    GROUP BY s.until, l.customer_id
),
scores AS (
    SELECT until, customer_id,
           ntile(4) OVER (PARTITION BY until ORDER BY recency DESC, customer_id) AS r,
           ntile(4) OVER (PARTITION BY until ORDER BY frequency, customer_id) AS f,
           ntile(4) OVER (PARTITION BY until ORDER BY monetary NULLS LAST, customer_id) AS m
    FROM metrics
),
segments AS (
    SELECT until, customer_id,
           CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r <= 2 AND m >= 4 THEN 'At Risk High Value'
                WHEN f >= 4 AND m >= 4 THEN 'Loyal' WHEN r <= 2 THEN 'Churn Risk' ELSE 'Needs Attention' END AS segment
    FROM scores
),
moves AS (
    SELECT coalesce(e.segment, 'New') AS earlier_segment, c.segment AS current_segment, count(*) AS customers
    FROM segments c LEFT JOIN segments e ON e.customer_id = c.customer_id AND e.until = DATE '2010-12-31'
    WHERE c.until = DATE '9999-12-31'
    GROUP BY ALL
)
SELECT earlier_segment, current_segment, customers, (((20000 * customers + total) // (2 * total))::DECIMAL(18, 0) * 0.01)::DECIMAL(18, 2) AS pct_of_earlier
FROM (SELECT *, sum(customers) OVER (PARTITION BY earlier_segment) AS total FROM moves)
