SELECT *, count(*) OVER (
    PARTITION BY customer_id, order_date IS NULL
    ORDER BY coalesce(CAST(order_date AS DATE) - DATE '1970-01-01', 0)
    RANGE BETWEEN 7 PRECEDING AND CURRENT ROW
) AS rolling_7d_order_count
FROM (SELECT DISTINCT order_id, customer_id, order_date FROM enriched)
