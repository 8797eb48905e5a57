SELECT md5(p.product_id) AS product_key, p.product_id,
       coalesce(t.product_category_en, 'Unknown') AS product_category, p.product_category_pt,
       p.product_weight_grams, p.product_length_cm, p.product_height_cm, p.product_width_cm,
       CAST(p.product_length_cm * p.product_height_cm * p.product_width_cm AS INTEGER) AS product_volume_cm3,
       p.product_photo_count, p.product_name_length, p.product_description_length
FROM stg_products p LEFT JOIN stg_category_translation t ON p.product_category_pt = t.product_category_pt
