WITH o AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        (CAST(purchased_at IS NOT NULL AS INT) + CAST(approved_at IS NOT NULL AS INT)
         + CAST(shipped_at IS NOT NULL AS INT) + CAST(delivered_at IS NOT NULL AS INT)
         + CAST(estimated_delivery_at IS NOT NULL AS INT)) DESC, order_status DESC NULLS LAST,
        -- the remaining columns, in table order, settle any tie left
        customer_id DESC NULLS LAST, order_status DESC NULLS LAST, purchased_at DESC NULLS LAST,
        approved_at DESC NULLS LAST, shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST,
        estimated_delivery_at DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM stg_orders)) WHERE rn = 1)
SELECT strftime(purchased_at, '%Y-%m') AS year_month, count(*) AS orders,
       avg(epoch_us(approved_at) - epoch_us(purchased_at)) / 3600000000.0 AS approval_hours,
       avg(epoch_us(shipped_at) - epoch_us(approved_at)) / 86400000000.0 AS carrier_days,
       avg(epoch_us(delivered_at) - epoch_us(shipped_at)) / 86400000000.0 AS delivery_days
FROM o WHERE purchased_at IS NOT NULL GROUP BY 1
