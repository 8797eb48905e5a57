WITH basket AS (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM basket GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       any_value(na.n) AS orders_a, any_value(nb.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM basket) / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY 1, 2
