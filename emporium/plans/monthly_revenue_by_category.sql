WITH l AS (SELECT DISTINCT * FROM fct_order_items
           WHERE order_status NOT IN ('canceled', 'unavailable') AND order_date IS NOT NULL),
a AS (SELECT strftime(order_date, '%Y-%m') AS year_month, product_category, count(*) AS item_lines,
             count(DISTINCT order_id) AS orders, CAST(sum(item_price) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(freight_value) AS DECIMAL(38,2)) AS freight
      FROM l GROUP BY 1, 2)
SELECT *, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY year_month) AS DOUBLE), 0) AS revenue_share
FROM a
