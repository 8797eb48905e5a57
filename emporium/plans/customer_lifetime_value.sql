SELECT s.customer_unique_id, count(*) AS orders,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS total_spent,
       CAST(sum(payment_total) AS DECIMAL(38,2)) AS total_paid,
       -- half-up rounding to cents in exact integer arithmetic
       CAST(sign(sum(order_total)) * ((2 * abs(CAST(sum(order_total) * 100 AS HUGEINT)) + count(*)) // (2 * count(*)))
            AS DECIMAL(38,2)) * 0.01 AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       any_value(cc.customer_state) AS current_state
FROM sold_orders s LEFT JOIN current_customers cc ON s.customer_unique_id = cc.customer_unique_id
GROUP BY s.customer_unique_id
