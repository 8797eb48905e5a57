SELECT strftime(order_date, '%Y-%m') AS year_month,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS buyers,
       count(*) FILTER (WHERE is_canceled) AS canceled_orders,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS gross_value,
       CAST(round(sum(order_total) / count(DISTINCT order_id), 2) AS DECIMAL(38,2)) AS avg_order_value,
       count(*) FILTER (WHERE is_delivered) AS delivered_orders,
       count(*) FILTER (WHERE is_delivered_late) AS late_orders,
       CAST(count(*) FILTER (WHERE is_delivered_late) AS DOUBLE) / nullif(count(is_delivered_late), 0) AS late_share,
       avg(days_to_delivery) AS avg_days_to_delivery
FROM one_order WHERE order_date IS NOT NULL GROUP BY 1
