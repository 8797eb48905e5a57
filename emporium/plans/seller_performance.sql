WITH lines AS (SELECT DISTINCT * FROM fct_order_items WHERE seller_id IS NOT NULL),
pairs AS (SELECT DISTINCT l.seller_id, l.order_id, o.review_score, o.is_delivered_late
          FROM lines l JOIN one_order o ON l.order_id = o.order_id),
lm AS (SELECT seller_id, count(*) AS item_lines, CAST(sum(item_price) AS DECIMAL(38,2)) AS revenue FROM lines GROUP BY 1),
om AS (SELECT seller_id, count(*) AS orders, avg(CAST(review_score AS DOUBLE)) AS avg_review_score,
              CAST(count(*) FILTER (WHERE is_delivered_late) AS DOUBLE) / nullif(count(is_delivered_late), 0) AS late_share
       FROM pairs GROUP BY 1)
SELECT om.seller_id, om.orders, lm.item_lines, lm.revenue, om.avg_review_score, om.late_share
FROM om JOIN lm ON om.seller_id = lm.seller_id
