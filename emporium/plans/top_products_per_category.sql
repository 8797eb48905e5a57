WITH p AS (SELECT product_category, product_id, CAST(sum(item_price) AS DECIMAL(38,2)) AS revenue,
                  count(*) AS item_lines
           FROM (SELECT DISTINCT * FROM fct_order_items)
           WHERE order_status NOT IN ('canceled', 'unavailable') AND product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM p)
SELECT product_category, rank, product_id, revenue, item_lines FROM r WHERE rank <= 5
