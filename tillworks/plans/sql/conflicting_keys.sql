-- Inside a list, null counts as a distinct value.
SELECT 'shop_orders' AS table_name, order_id AS key_value, count(*) AS version_count,
       concat_ws(',',
           if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
           if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
           if(count(DISTINCT [status]) > 1, 'status', NULL),
           if(count(DISTINCT [total_amount]) > 1, 'total_amount', NULL),
           if(count(DISTINCT [discount_pct]) > 1, 'discount_pct', NULL)
       ) AS differing_columns
FROM (SELECT DISTINCT * FROM distinct_orders WHERE order_id IS NOT NULL)
GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_order_items' AS table_name, item_id AS key_value, count(*) AS version_count,
       concat_ws(',',
           if(count(DISTINCT [order_id]) > 1, 'order_id', NULL),
           if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
           if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
           if(count(DISTINCT [unit_price]) > 1, 'unit_price', NULL),
           if(count(DISTINCT [category]) > 1, 'category', NULL)
       ) AS differing_columns
FROM (SELECT DISTINCT * FROM clean_items WHERE item_id IS NOT NULL)
GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_customers' AS table_name, customer_id AS key_value, count(*) AS version_count,
       concat_ws(',',
           if(count(DISTINCT [signup_date]) > 1, 'signup_date', NULL),
           if(count(DISTINCT [country]) > 1, 'country', NULL),
           if(count(DISTINCT [customer_tier]) > 1, 'customer_tier', NULL),
           if(count(DISTINCT [email]) > 1, 'email', NULL)
       ) AS differing_columns
FROM (SELECT DISTINCT * FROM clean_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_returns' AS table_name, return_id AS key_value, count(*) AS version_count,
       concat_ws(',',
           if(count(DISTINCT [order_id]) > 1, 'order_id', NULL),
           if(count(DISTINCT [return_date]) > 1, 'return_date', NULL),
           if(count(DISTINCT [reason]) > 1, 'reason', NULL),
           if(count(DISTINCT [refund_amount]) > 1, 'refund_amount', NULL)
       ) AS differing_columns
FROM (SELECT DISTINCT * FROM clean_returns WHERE return_id IS NOT NULL)
GROUP BY return_id HAVING count(*) > 1
