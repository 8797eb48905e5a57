SELECT 'item' AS source, order_id, order_item_id AS seq, price AS amount FROM raw_order_items WHERE price < 0
UNION ALL SELECT 'payment', order_id, payment_sequential, payment_value FROM raw_order_payments WHERE payment_value < 0
