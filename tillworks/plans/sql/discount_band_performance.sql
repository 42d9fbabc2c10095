SELECT if(discount_pct BETWEEN 0 AND 100, CAST(ceil(discount_pct / 10) * 10 AS INTEGER), NULL)
           AS up_to_pct,
       count(*) AS order_count, round(sum(net_amount), 4) AS net_revenue,
       round(sum(total_amount - net_amount), 4) AS discounts, round(sum(refunded), 4) AS refunds,
       avg(CAST(was_returned IS NOT NULL AS INTEGER)) AS return_rate
FROM latest_orders
LEFT JOIN (
    SELECT order_id, true AS was_returned, sum(refund_amount) AS refunded FROM refunds GROUP BY ALL
) USING (order_id)
GROUP BY ALL
