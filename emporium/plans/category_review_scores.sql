SELECT p.product_category, count(*) AS reviewed_orders,
       avg(CAST(o.review_score AS DOUBLE)) AS mean_review_score,
       avg(CASE WHEN o.review_score < 3 THEN 1.0 ELSE 0.0 END) AS low_score_share
FROM (SELECT DISTINCT order_id, product_category FROM fct_order_items) p
JOIN one_order o ON p.order_id = o.order_id
WHERE o.review_score IS NOT NULL
GROUP BY p.product_category
