SELECT DISTINCT return_id, order_id, customer_id, refund_amount, total_amount, discount_pct,
                net_amount
FROM clean_returns JOIN placed USING (order_id)
WHERE refund_amount > net_amount
