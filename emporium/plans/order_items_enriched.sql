SELECT * FROM order_items_enriched
