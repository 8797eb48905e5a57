SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows, count(*) AS total_rows FROM raw_orders
UNION ALL SELECT 'raw_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM raw_orders
UNION ALL SELECT 'raw_orders', 'order_purchase_timestamp', count(*) FILTER (WHERE order_purchase_timestamp IS NULL), count(*) FROM raw_orders
UNION ALL SELECT 'raw_customers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM raw_customers
UNION ALL SELECT 'raw_customers', 'customer_unique_id', count(*) FILTER (WHERE customer_unique_id IS NULL), count(*) FROM raw_customers
UNION ALL SELECT 'raw_customers', 'customer_state', count(*) FILTER (WHERE customer_state IS NULL), count(*) FROM raw_customers
UNION ALL SELECT 'raw_order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL), count(*) FROM raw_order_items
UNION ALL SELECT 'raw_order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM raw_order_items
UNION ALL SELECT 'raw_order_items', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL), count(*) FROM raw_order_items
UNION ALL SELECT 'raw_order_payments', 'order_id', count(*) FILTER (WHERE order_id IS NULL), count(*) FROM raw_order_payments
UNION ALL SELECT 'raw_order_reviews', 'review_score', count(*) FILTER (WHERE review_score IS NULL), count(*) FROM raw_order_reviews
