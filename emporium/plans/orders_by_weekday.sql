SELECT d.day_of_week, d.day_name, count(*) AS orders,
       CAST(sum(o.order_total) AS DECIMAL(38,2)) AS gross_value,
       count(*) FILTER (WHERE o.is_canceled) AS canceled_orders
FROM one_order o JOIN dim_date d ON o.order_date = d.date_key GROUP BY 1, 2
