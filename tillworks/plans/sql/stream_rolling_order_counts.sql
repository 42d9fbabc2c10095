SELECT customer_id, order_date, day_order_count,
       CAST(sum(day_order_count) OVER (
           PARTITION BY customer_id ORDER BY day
           RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW
       ) AS BIGINT) AS rolling_7d_order_count
FROM (
    SELECT customer_id, order_date, day, count(DISTINCT order_id) AS day_order_count
    FROM placed WHERE day IS NOT NULL GROUP BY ALL
)
