-- Staged views of the nine raw tables, as DuckDB common table expressions.
-- Each query's reference SQL continues this WITH clause.
WITH stg_customers AS (
    SELECT customer_id, customer_unique_id,
           CAST(customer_zip_code_prefix AS VARCHAR) AS customer_zip_prefix,
           upper(substr(nullif(trim(customer_city, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288))), ''), 1, 1)) || lower(substr(nullif(trim(customer_city, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288))), ''), 2)) AS customer_city,
           upper(trim(customer_state, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288)))) AS customer_state
    FROM raw_customers
),
stg_orders AS (
    SELECT order_id, customer_id,
           lower(trim(order_status, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288)))) AS order_status,
           order_purchase_timestamp AS purchased_at,
           order_approved_at AS approved_at,
           order_delivered_carrier_date AS shipped_at,
           order_delivered_customer_date AS delivered_at,
           order_estimated_delivery_date AS estimated_delivery_at
    FROM raw_orders
),
stg_order_items AS (
    SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_number, product_id, seller_id,
           shipping_limit_date AS shipping_limit_at,
           CAST(price AS DECIMAL(10,2)) AS item_price,
           CAST(freight_value AS DECIMAL(10,2)) AS freight_value
    FROM raw_order_items
),
stg_order_payments AS (
    SELECT order_id, CAST(payment_sequential AS INTEGER) AS payment_sequence,
           lower(trim(payment_type, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288)))) AS payment_type,
           CAST(payment_installments AS INTEGER) AS payment_installments,
           CAST(payment_value AS DECIMAL(10,2)) AS payment_value
    FROM raw_order_payments
),
stg_order_reviews AS (
    SELECT review_id, order_id, CAST(review_score AS INTEGER) AS review_score,
           nullif(trim(review_comment_title, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288))), '') AS review_title,
           nullif(trim(review_comment_message, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288))), '') AS review_message,
           review_creation_date AS review_created_at,
           review_answer_timestamp AS review_answered_at
    FROM raw_order_reviews
),
stg_products AS (
    SELECT product_id,
           nullif(trim(product_category_name, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288))), '') AS product_category_pt,
           product_name_lenght AS product_name_length,
           product_description_lenght AS product_description_length,
           product_photos_qty AS product_photo_count,
           product_weight_g AS product_weight_grams,
           product_length_cm, product_height_cm, product_width_cm
    FROM raw_products
),
stg_sellers AS (
    SELECT seller_id,
           CAST(seller_zip_code_prefix AS VARCHAR) AS seller_zip_prefix,
           upper(substr(nullif(trim(seller_city, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288))), ''), 1, 1)) || lower(substr(nullif(trim(seller_city, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288))), ''), 2)) AS seller_city,
           upper(trim(seller_state, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288)))) AS seller_state
    FROM raw_sellers
),
stg_category_translation AS (
    SELECT nullif(trim(product_category_name, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288))), '') AS product_category_pt,
           upper(substr(nullif(trim(product_category_name_english, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288))), ''), 1, 1)) || lower(substr(nullif(trim(product_category_name_english, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288))), ''), 2)) AS product_category_en
    FROM raw_category_translation
),
stg_geolocation AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix,
           avg(geolocation_lat) AS latitude,
           avg(geolocation_lng) AS longitude,
           min(upper(substr(nullif(trim(geolocation_city, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288))), ''), 1, 1)) || lower(substr(nullif(trim(geolocation_city, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288))), ''), 2))) AS city,
           min(upper(trim(geolocation_state, (chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288))))) AS state
    FROM raw_geolocation
    GROUP BY geolocation_zip_code_prefix
),
order_events AS (
    SELECT 'item' AS kind, order_id, item_price AS amount, freight_value AS freight, product_id, seller_id, NULL AS installments, NULL AS score FROM stg_order_items
    UNION ALL SELECT 'payment', order_id, payment_value, NULL, NULL, NULL, payment_installments, NULL FROM stg_order_payments
    UNION ALL SELECT 'review', order_id, NULL, NULL, NULL, NULL, NULL, review_score FROM stg_order_reviews
),
order_totals AS (
    SELECT order_id,
           nullif(count(*) FILTER (kind = 'item'), 0) AS item_count,
           CAST(sum(amount) FILTER (kind = 'item') AS DECIMAL(38,2)) AS items_total,
           CAST(sum(freight) AS DECIMAL(38,2)) AS freight_total,
           CASE WHEN bool_or(kind = 'item') THEN count(DISTINCT product_id) END AS distinct_product_count,
           CASE WHEN bool_or(kind = 'item') THEN count(DISTINCT seller_id) END AS distinct_seller_count,
           nullif(count(*) FILTER (kind = 'payment'), 0) AS payment_count,
           CAST(sum(amount) FILTER (kind = 'payment') AS DECIMAL(38,2)) AS payment_total,
           max(installments) AS max_installments,
           CAST(round(CAST(sum(score) AS DECIMAL(18,0)) / nullif(count(score), 0), 2) AS DECIMAL(3,2)) AS review_score,
           nullif(count(*) FILTER (kind = 'review'), 0) AS review_count
    FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id
),
order_items_enriched AS (
    SELECT i.*, coalesce(t.product_category_en, 'Unknown') AS product_category
    FROM stg_order_items i
    LEFT JOIN stg_products p ON i.product_id = p.product_id
    LEFT JOIN stg_category_translation t ON p.product_category_pt = t.product_category_pt
),
fct_order_items AS (
    SELECT md5(e.order_id || '-' || CAST(e.order_item_number AS VARCHAR)) AS order_item_key,
           e.order_id, e.order_item_number, e.product_id, e.seller_id, e.product_category,
           o.order_status, o.purchased_at, CAST(o.purchased_at AS DATE) AS order_date,
           e.item_price, e.freight_value,
           CAST(e.item_price + e.freight_value AS DECIMAL(11,2)) AS item_total,
           e.shipping_limit_at
    FROM order_items_enriched e
    JOIN stg_orders o ON e.order_id = o.order_id
),
fct_payments AS (
    SELECT md5(p.order_id || '-' || CAST(p.payment_sequence AS VARCHAR)) AS payment_key,
           p.order_id, p.payment_sequence, p.payment_type, p.payment_installments, p.payment_value,
           p.payment_installments > 1 AS is_installment_payment,
           o.order_status, CAST(o.purchased_at AS DATE) AS order_date
    FROM stg_order_payments p
    JOIN stg_orders o ON p.order_id = o.order_id
),
fct_order_items_distinct AS (
    SELECT DISTINCT * FROM fct_order_items
),
dim_date AS (
    SELECT CAST(d AS DATE) AS date_key, CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(month(d) AS INTEGER) AS month_number,
           strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_short,
           CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(day(d) AS INTEGER) AS day_of_month,
           CAST(dayofweek(d) AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
           dayofweek(d) IN (0, 6) AS is_weekend,
           CAST(date_trunc('month', d) AS DATE) AS month_start_date,
           CAST(last_day(d) AS DATE) AS month_end_date,
           strftime(d, '%Y-%m') AS year_month
    FROM range(DATE '2021-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)
),
person_orders AS (
    SELECT o.order_id, o.customer_id, o.purchased_at, c.customer_unique_id
    FROM stg_orders o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM stg_customers) c
      ON o.customer_id = c.customer_id
    WHERE c.customer_unique_id IS NOT NULL AND o.purchased_at IS NOT NULL
),
replay_runs AS (
    SELECT CAST(r AS TIMESTAMP) AS t
    FROM range(TIMESTAMP '2021-02-01', TIMESTAMP '2024-01-02', INTERVAL 1 MONTH) tbl(r)
),
replay_events AS (
    SELECT c.customer_unique_id, c.customer_city, c.customer_state, c.customer_zip_prefix,
           o.purchased_at, o.customer_id
    FROM stg_orders o JOIN (SELECT DISTINCT * FROM stg_customers) c ON o.customer_id = c.customer_id
    WHERE o.purchased_at IS NOT NULL
),
replay_state AS (
    SELECT t, customer_unique_id, customer_city, customer_state, customer_zip_prefix FROM (
        SELECT r.t, e.*, row_number() OVER (
            PARTITION BY r.t, e.customer_unique_id
            ORDER BY e.purchased_at DESC, e.customer_id DESC) AS rn
        FROM replay_runs r JOIN replay_events e ON e.purchased_at < r.t
    ) WHERE rn = 1
),
replay_changes AS (
    SELECT *,
           lag(customer_city) OVER w AS pc, lag(customer_state) OVER w AS ps,
           lag(customer_zip_prefix) OVER w AS pz, lag(t) OVER w AS pt
    FROM replay_state
    WINDOW w AS (PARTITION BY customer_unique_id ORDER BY t)
),
replay_history AS (
    SELECT customer_unique_id, customer_city, customer_state, customer_zip_prefix,
           t AS valid_from,
           lead(t) OVER (PARTITION BY customer_unique_id ORDER BY t) AS valid_to
    FROM replay_changes
    WHERE pt IS NULL OR customer_city IS DISTINCT FROM pc
       OR customer_state IS DISTINCT FROM ps OR customer_zip_prefix IS DISTINCT FROM pz
),
current_customers AS (
    SELECT customer_unique_id, customer_city, customer_state, customer_zip_prefix, valid_from
    FROM replay_history WHERE valid_to IS NULL
)
