WITH delays AS (
    SELECT reason, CAST(CAST(return_date AS DATE) - day AS INTEGER) AS delay
    FROM (SELECT DISTINCT * EXCLUDE (refund_amount) FROM clean_returns)
    JOIN order_days USING (order_id)
    WHERE return_date IS NOT NULL
)
SELECT reason, count(*) AS return_count, count(*) FILTER (delay < 0) AS early_count,
       avg(delay) AS mean_days,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days
FROM delays
GROUP BY reason
