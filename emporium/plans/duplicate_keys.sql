SELECT 'raw_orders' AS table_name, 'order_id' AS key_column, order_id AS key_value, count(*) AS n_rows FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'raw_customers', 'customer_id', customer_id, count(*) FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'raw_products', 'product_id', product_id, count(*) FROM raw_products WHERE product_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'raw_sellers', 'seller_id', seller_id, count(*) FROM raw_sellers WHERE seller_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'raw_order_reviews', 'review_id', review_id, count(*) FROM raw_order_reviews WHERE review_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'raw_category_translation', 'product_category_name', product_category_name, count(*) FROM raw_category_translation WHERE product_category_name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
