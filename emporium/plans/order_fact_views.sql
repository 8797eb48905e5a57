-- Views over the stored order fact, which the reader provides as the table fct_orders.
one_order AS (
    SELECT DISTINCT ON (order_id) *
    FROM fct_orders
    ORDER BY order_id,
             -- the most complete row first, then the greatest status
             (SELECT count(t) FROM unnest([purchased_at, approved_at, shipped_at, delivered_at, estimated_delivery_at]) u(t)) DESC,
             order_status DESC NULLS LAST, customer_order_id DESC NULLS LAST,
             purchased_at DESC NULLS LAST, approved_at DESC NULLS LAST, shipped_at DESC NULLS LAST,
             delivered_at DESC NULLS LAST, estimated_delivery_at DESC NULLS LAST
),
sold_orders AS (
    SELECT * FROM one_order
    WHERE order_status NOT IN ('canceled', 'unavailable') AND customer_unique_id IS NOT NULL
)
