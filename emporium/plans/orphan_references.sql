SELECT 'orders_customer' AS relation, customer_id AS missing_key, count(*) AS n_rows FROM raw_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'items_order', order_id, count(*) FROM raw_order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'items_product', product_id, count(*) FROM raw_order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'items_seller', seller_id, count(*) FROM raw_order_items
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM raw_sellers WHERE seller_id IS NOT NULL) GROUP BY 2
