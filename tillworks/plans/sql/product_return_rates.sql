WITH lines AS (
    SELECT DISTINCT category, product_id, order_id,
           EXISTS (FROM clean_returns r WHERE r.order_id = i.order_id) AS returned
    FROM clean_items i SEMI JOIN placed USING (order_id)
    WHERE product_id IS NOT NULL
),
categories AS (
    SELECT category, count(DISTINCT order_id) FILTER (returned) / count(DISTINCT order_id) AS rate
    FROM lines GROUP BY ALL
)
SELECT lines.category, product_id, count(*) AS order_count,
       count(*) FILTER (returned) AS returned_orders, returned_orders / order_count AS return_rate,
       rate AS category_return_rate
FROM lines JOIN categories ON categories.category IS NOT DISTINCT FROM lines.category
GROUP BY lines.category, product_id, rate
