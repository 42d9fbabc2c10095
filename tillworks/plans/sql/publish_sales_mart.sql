-- The keys are those of a first publication, which numbers the members in their order.
WITH versions AS (
    SELECT *, row_number() OVER (ORDER BY customer_id, version_no) AS customer_key FROM history
),
products AS (
    SELECT product_id, first(category ORDER BY uses DESC, category) AS category,
           row_number() OVER (ORDER BY product_id) AS product_key
    FROM (SELECT product_id, category, count(category) AS uses FROM clean_items GROUP BY ALL)
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT item_id, order_id, o.customer_id, order_date, quantity, quantity * unit_price AS line_amount,
       coalesce(customer_key, 0) AS customer_key, version_no, country, customer_tier,
       coalesce(product_key, 0) AS product_key, product_id, p.category
FROM clean_items
JOIN latest_orders o USING (order_id)
LEFT JOIN products p USING (product_id)
LEFT JOIN versions v ON v.customer_id = o.customer_id
    AND day >= coalesce(valid_from, day) AND day < coalesce(valid_to, day + 1)
