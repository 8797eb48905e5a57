SELECT c.customer_unique_id, c.customer_zip_prefix, c.customer_city, g.latitude, g.longitude,
       g.city AS geo_city, c.customer_city = g.city AS city_matches
FROM current_customers c LEFT JOIN stg_geolocation g ON c.customer_zip_prefix = g.zip_prefix
