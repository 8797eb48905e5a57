SELECT 'order_status' AS column_name, order_status AS value, count(*) AS n_rows FROM stg_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved') GROUP BY 2
UNION ALL SELECT 'payment_type', payment_type, count(*) FROM stg_order_payments
WHERE payment_type IS NOT NULL AND payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined') GROUP BY 2
UNION ALL SELECT 'review_score', CAST(review_score AS VARCHAR), count(*) FROM stg_order_reviews
WHERE review_score IS NOT NULL AND review_score NOT IN (1, 2, 3, 4, 5) GROUP BY 2
