WITH l AS (SELECT DISTINCT * FROM fct_order_items WHERE order_status NOT IN ('canceled', 'unavailable')),
c AS (SELECT DISTINCT customer_id, customer_state FROM stg_customers),
j AS (SELECT s.seller_state, c.customer_state, l.order_id, l.freight_value, o.days_to_delivery
      FROM l LEFT JOIN stg_sellers s ON l.seller_id = s.seller_id
      LEFT JOIN one_order o ON l.order_id = o.order_id
      LEFT JOIN c ON o.customer_order_id = c.customer_id),
lm AS (SELECT seller_state, customer_state, count(*) AS item_lines, avg(CAST(freight_value AS DOUBLE)) AS avg_freight FROM j GROUP BY 1, 2),
om AS (SELECT seller_state, customer_state, count(*) AS orders, avg(days_to_delivery) AS avg_days_to_delivery
       FROM (SELECT DISTINCT seller_state, customer_state, order_id, days_to_delivery FROM j) GROUP BY 1, 2)
SELECT lm.seller_state, lm.customer_state, item_lines, orders, avg_freight, avg_days_to_delivery
FROM lm JOIN om ON lm.seller_state IS NOT DISTINCT FROM om.seller_state
              AND lm.customer_state IS NOT DISTINCT FROM om.customer_state
