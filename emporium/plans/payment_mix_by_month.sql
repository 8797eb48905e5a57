WITH p AS (SELECT DISTINCT * FROM fct_payments WHERE order_date IS NOT NULL),
a AS (SELECT strftime(order_date, '%Y-%m') AS year_month, payment_type, count(*) AS payments,
             count(DISTINCT order_id) AS orders, CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value,
             avg(payment_installments) AS avg_installments
      FROM p GROUP BY 1, 2)
SELECT year_month, payment_type, payments, orders, total_value,
       CAST(total_value AS DOUBLE) / nullif(CAST(sum(total_value) OVER (PARTITION BY year_month) AS DOUBLE), 0) AS value_share,
       avg_installments
FROM a
