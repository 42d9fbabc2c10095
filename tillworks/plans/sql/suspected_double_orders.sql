WITH purchases AS (SELECT DISTINCT order_id, customer_id, order_date, day, total_amount FROM placed)
SELECT p.order_id, p.customer_id, p.order_date, p.total_amount,
       min(twin.order_id) AS original_order_id
FROM purchases p JOIN purchases twin USING (customer_id, total_amount)
WHERE twin.order_id < p.order_id AND abs(twin.day - p.day) <= 1
GROUP BY ALL
