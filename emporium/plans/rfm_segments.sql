WITH p AS (SELECT customer_unique_id, count(*) AS frequency,
                  CAST(sum(order_total) AS DECIMAL(38,2)) AS monetary,
                  CAST(datediff('day', max(order_date), DATE '2024-01-01') AS INTEGER) AS recency_days
           FROM sold_orders WHERE order_date <= DATE '2023-12-31' GROUP BY 1),
s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_unique_id) AS INTEGER) AS r_score,
              CAST(ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS f_score,
              CAST(ntile(5) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS m_score FROM p)
SELECT customer_unique_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM s
