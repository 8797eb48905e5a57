SELECT md5(s.seller_id) AS seller_key, s.seller_id, s.seller_city, s.seller_state, s.seller_zip_prefix,
       coalesce(a.total_orders, 0) AS total_orders, coalesce(a.total_items_sold, 0) AS total_items_sold,
       CAST(coalesce(a.lifetime_revenue, 0) AS DECIMAL(38,2)) AS lifetime_revenue
FROM stg_sellers s LEFT JOIN (
    SELECT seller_id, count(DISTINCT order_id) AS total_orders, count(*) AS total_items_sold,
           CAST(sum(item_price) AS DECIMAL(38,2)) AS lifetime_revenue
    FROM stg_order_items GROUP BY seller_id) a ON s.seller_id = a.seller_id
