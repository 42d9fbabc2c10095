SELECT *, CASE
    WHEN order_id IS NULL THEN 'null_order_id'
    WHEN NOT EXISTS (FROM shop_orders o WHERE o.order_id = r.order_id) THEN 'unknown_order'
    ELSE 'order_dropped'
END AS unmatched_reason
FROM clean_returns r ANTI JOIN enriched USING (order_id)
