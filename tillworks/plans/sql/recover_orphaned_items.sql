SELECT orphans.*, customer_id, order_date, last_update_id AS update_id
FROM orphans JOIN updated_orders USING (order_id)
