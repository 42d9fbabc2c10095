WITH stored AS (
    SELECT 'before' AS moment, order_id, order_date, net_amount FROM enriched
    UNION ALL
    SELECT 'after', order_id, order_date, total_amount * (1 - discount_pct / 100)
    FROM current_orders JOIN clean_customers USING (customer_id) JOIN clean_items USING (order_id)
)
SELECT CAST(order_date[1:4] AS INTEGER) AS year, CAST(order_date[6:7] AS INTEGER) AS month,
       bool_or(order_id IN (SELECT order_id FROM winners)) AS rewritten,
       count(*) FILTER (moment = 'before') AS rows_before,
       count(*) FILTER (moment = 'after') AS rows_after,
       round(sum(net_amount) FILTER (moment = 'after'), 4) AS net_amount_after
FROM stored
GROUP BY year, month
