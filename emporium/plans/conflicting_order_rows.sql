SELECT order_id, count(*) AS n_rows, count(DISTINCT raw_orders) AS n_distinct_rows,
       array_to_string(list_sort(list_distinct(list(order_status))), '|') AS statuses,
       bool_or(order_delivered_customer_date IS NOT NULL) AS has_delivery_time
FROM raw_orders GROUP BY order_id HAVING count(DISTINCT raw_orders) > 1
