SELECT seller_id, strftime(order_date, '%Y-%m') AS year_month, count(*) AS item_lines,
       count(DISTINCT order_id) AS orders, CAST(sum(item_price) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(freight_value) AS DECIMAL(38,2)) AS freight, count(DISTINCT product_category) AS categories
FROM (SELECT DISTINCT * FROM fct_order_items) WHERE seller_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
