SELECT 'shop_orders' AS table_name, count(*) AS raw_rows,
       count(*) - count(order_id) AS null_key_rows,
       (SELECT count(order_id) FROM distinct_orders) AS distinct_rows,
       (SELECT count(order_id) FROM (SELECT DISTINCT * FROM distinct_orders)) AS normalised_rows,
       count(DISTINCT order_id) AS distinct_keys
FROM shop_orders
UNION ALL
SELECT 'shop_order_items', count(*), count(*) - count(item_id),
       (SELECT count(*) FROM clean_items),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_items)),
       count(DISTINCT item_id)
FROM shop_order_items
UNION ALL
SELECT 'shop_customers', count(*), count(*) - count(customer_id),
       (SELECT count(*) FROM clean_customers),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_customers)),
       count(DISTINCT customer_id)
FROM shop_customers
UNION ALL
SELECT 'shop_returns', count(*), count(*) - count(return_id),
       (SELECT count(*) FROM clean_returns),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_returns)),
       count(DISTINCT return_id)
FROM shop_returns
