SELECT f.order_id, f.order_date, f.purchased_at, f.customer_unique_id,
       h.customer_state, h.customer_city, h.valid_from
FROM fct_orders f JOIN replay_history h
  ON f.customer_unique_id = h.customer_unique_id
 AND h.valid_from <= f.purchased_at
 AND f.purchased_at < coalesce(h.valid_to, TIMESTAMP '9999-12-31')
