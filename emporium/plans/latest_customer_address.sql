SELECT customer_unique_id, customer_city, customer_state, customer_zip_prefix FROM (
    SELECT c.*, row_number() OVER (
        PARTITION BY c.customer_unique_id
        ORDER BY o.last_purchase DESC NULLS LAST, c.customer_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM stg_customers) c
    LEFT JOIN (SELECT customer_id, max(purchased_at) AS last_purchase FROM stg_orders GROUP BY customer_id) o
      ON c.customer_id = o.customer_id
) WHERE rn = 1
