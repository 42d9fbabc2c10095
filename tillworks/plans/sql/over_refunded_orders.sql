SELECT order_id, round(worth, 4) AS net_amount, count(*) AS refund_count,
       max(refund_amount) AS largest_refund, round(sum(refund_amount), 4) AS refund_total,
       round(sum(refund_amount) - worth, 4) AS excess
FROM (SELECT order_id, max(net_amount) AS worth FROM placed GROUP BY ALL)
JOIN refunds USING (order_id)
WHERE refund_amount IS NOT NULL
GROUP BY order_id, worth
HAVING excess >= 0.01
