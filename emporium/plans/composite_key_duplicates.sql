SELECT 'raw_order_items' AS table_name, order_id, CAST(order_item_id AS INTEGER) AS seq, count(*) AS n_rows,
       count(DISTINCT (product_id, seller_id, shipping_limit_date, price, freight_value)) = 1
       AND count(*) = count(*) AS is_exact_repeat
FROM raw_order_items GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_order_payments', order_id, CAST(payment_sequential AS INTEGER), count(*),
       count(DISTINCT (payment_type, payment_installments, payment_value)) = 1
FROM raw_order_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1
