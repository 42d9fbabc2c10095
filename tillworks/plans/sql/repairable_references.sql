WITH links(table_name, column_name, broken_id) AS (
    SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders
    UNION ALL SELECT 'shop_order_items', 'order_id', order_id FROM shop_order_items
    UNION ALL SELECT 'shop_returns', 'order_id', order_id FROM shop_returns
),
ids(column_name, id) AS (
    SELECT 'customer_id', customer_id FROM shop_customers
    UNION SELECT 'order_id', order_id FROM shop_orders
)
SELECT table_name, l.column_name, broken_id, min(id) AS suggested_id, count(*) AS row_count
FROM links l
JOIN ids ON ids.column_name = l.column_name AND lower(trim(id, ' ')) = lower(trim(broken_id, ' '))
GROUP BY ALL
HAVING count(DISTINCT id) = 1 AND min(id) <> broken_id
