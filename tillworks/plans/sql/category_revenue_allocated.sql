WITH fractions AS (
    SELECT order_id, category,
           quantity * unit_price / sum(quantity * unit_price) OVER (PARTITION BY order_id) AS part
    FROM clean_items WHERE quantity > 0 AND unit_price > 0
)
SELECT year_month, category, sum(net_amount * coalesce(part, 1)) AS allocated_revenue
FROM order_versions LEFT JOIN fractions USING (order_id)
WHERE net_amount IS NOT NULL
GROUP BY ALL
