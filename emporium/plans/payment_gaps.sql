SELECT o.order_id, o.order_status, o.order_total, o.payment_total,
       CAST(o.payment_total - o.order_total AS DECIMAL(38,2)) AS gap, t.payment_count
FROM one_order o LEFT JOIN order_totals t ON o.order_id = t.order_id
WHERE abs(o.payment_total - o.order_total) > 0.01
