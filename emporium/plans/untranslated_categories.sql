WITH p AS (SELECT product_id, product_category_pt FROM stg_products
           WHERE product_category_pt IS NULL
              OR product_category_pt NOT IN (SELECT product_category_pt FROM stg_category_translation WHERE product_category_pt IS NOT NULL)),
s AS (SELECT product_id, count(*) AS n, sum(item_price) AS rev FROM stg_order_items GROUP BY 1)
SELECT p.product_category_pt, count(*) AS products, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS item_lines,
       CAST(coalesce(sum(s.rev), 0) AS DECIMAL(38,2)) AS revenue
FROM p LEFT JOIN s ON p.product_id = s.product_id GROUP BY 1
