SELECT table_name, column_name, label,
       first_value(label) OVER (
           PARTITION BY column_name, lower(trim(label, ' ')) ORDER BY row_count DESC, label
       ) AS usual_label,
       row_count
FROM (
    SELECT table_name, column_name, label, count(*) AS row_count
    FROM (
        SELECT 'shop_orders', 'status', status FROM shop_orders
        UNION ALL SELECT 'shop_order_items', 'category', category FROM shop_order_items
        UNION ALL SELECT 'shop_customers', 'country', country FROM shop_customers
        UNION ALL SELECT 'shop_customers', 'customer_tier', customer_tier FROM shop_customers
        UNION ALL SELECT 'shop_returns', 'reason', reason FROM shop_returns
    ) labels(table_name, column_name, label)
    GROUP BY ALL
)
QUALIFY label <> usual_label
