WITH l AS (SELECT DISTINCT * FROM fct_order_items
           WHERE order_status NOT IN ('canceled', 'unavailable') AND order_date IS NOT NULL),
a AS (SELECT strftime(order_date, '%Y-%m') AS year_month, product_category,
             CAST(sum(item_price) AS DECIMAL(38,2)) AS revenue FROM l GROUP BY 1, 2)
SELECT year_month, product_category, revenue,
       CAST(sum(revenue) OVER (PARTITION BY product_category, substr(year_month, 1, 4) ORDER BY year_month) AS DECIMAL(38,2)) AS running_revenue_ytd
FROM a
