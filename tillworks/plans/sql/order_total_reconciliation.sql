SELECT order_id, total_amount, count(item_id) AS item_count,
       count(item_id) - count(quantity * unit_price) AS unpriced_items,
       round(coalesce(sum(quantity * unit_price), 0), 4) AS items_total,
       round(total_amount - coalesce(sum(quantity * unit_price), 0), 4) AS difference
FROM (SELECT DISTINCT order_id, total_amount FROM placed WHERE total_amount IS NOT NULL)
LEFT JOIN clean_items USING (order_id)
GROUP BY order_id, total_amount
HAVING abs(difference) >= 0.01
