WITH owners AS (SELECT DISTINCT customer_id, order_id FROM placed),
refunded AS (
    SELECT customer_id, sum(refund_amount) AS paid
    FROM owners JOIN refunds USING (order_id) GROUP BY ALL
),
favourites AS (
    SELECT customer_id, first(category ORDER BY items DESC, category) AS top_category
    FROM (
        SELECT customer_id, category, count(DISTINCT item_id) AS items
        FROM owners JOIN clean_items USING (order_id)
        WHERE category IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT customer_id, count(DISTINCT order_id) AS order_count,
       min(day) AS first_order_date, max(day) AS last_order_date,
       round(coalesce(sum(net_amount), 0), 4) AS net_spend,
       round(coalesce(any_value(paid), 0), 4) AS refund_total, top_category
FROM profiles
LEFT JOIN order_versions USING (customer_id)
LEFT JOIN refunded USING (customer_id)
LEFT JOIN favourites USING (customer_id)
GROUP BY ALL
