WITH used AS (SELECT 'customer' AS party, customer_zip_prefix AS zip_prefix FROM stg_customers
              UNION ALL SELECT 'seller', seller_zip_prefix FROM stg_sellers)
SELECT party, zip_prefix, count(*) AS n_rows FROM used
WHERE zip_prefix IS NOT NULL AND zip_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM raw_geolocation)
GROUP BY 1, 2
