WITH c AS (SELECT DISTINCT customer_id, customer_state FROM stg_customers)
SELECT c.customer_state, CAST(year(o.order_date) AS INTEGER) AS year, count(*) AS delivered_orders,
       count(*) FILTER (WHERE o.is_delivered_late) AS late_orders,
       CAST(count(*) FILTER (WHERE o.is_delivered_late) AS DOUBLE) / count(*) AS late_share,
       avg(o.delivery_delay_days) FILTER (WHERE o.is_delivered_late) AS avg_delay_days
FROM one_order o LEFT JOIN c ON o.customer_order_id = c.customer_id
WHERE o.is_delivered_late IS NOT NULL GROUP BY 1, 2
