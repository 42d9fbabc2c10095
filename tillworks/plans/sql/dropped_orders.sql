SELECT * FROM (
    SELECT order_id, customer_id, order_date, net_amount, CASE
        WHEN order_id IS NULL THEN 'null_order_id'
        WHEN customer_id IS NULL THEN 'null_customer_id'
        WHEN NOT EXISTS (FROM shop_customers c WHERE c.customer_id = o.customer_id)
            THEN 'unknown_customer'
        WHEN NOT EXISTS (FROM clean_items i WHERE i.order_id = o.order_id) THEN 'no_items'
    END AS drop_reason
    FROM distinct_orders o
)
WHERE drop_reason IS NOT NULL
