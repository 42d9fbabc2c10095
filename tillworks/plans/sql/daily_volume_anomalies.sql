WITH daily AS (
    SELECT table_name, day, count(*) AS row_count
    FROM (
        SELECT 'shop_orders' AS table_name, order_date AS spelling FROM shop_orders
        UNION ALL SELECT 'shop_customers', signup_date FROM shop_customers
        UNION ALL SELECT 'shop_returns', return_date FROM shop_returns
    ) JOIN calendar USING (spelling)
    WHERE day NOT IN (DATE '1970-01-01', DATE '2099-12-31')
    GROUP BY ALL
),
deliveries AS (
    FROM daily QUALIFY row_count >= 0.05 * median(row_count) OVER (PARTITION BY table_name)
),
days AS (
    SELECT table_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM deliveries GROUP BY table_name
),
judged AS (
    SELECT d.table_name, d.day, list_median(list(e.row_count ORDER BY e.day DESC)[:4]) AS usual_count
    FROM days d JOIN deliveries e
        ON e.table_name = d.table_name AND weekday(e.day) = weekday(d.day) AND e.day < d.day
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT table_name, day, coalesce(d.row_count, 0) AS row_count, usual_count
FROM judged LEFT JOIN daily d USING (table_name, day)
WHERE coalesce(d.row_count, 0) NOT BETWEEN usual_count / 1.5 AND usual_count * 1.5
  AND abs(coalesce(d.row_count, 0) - usual_count) > 5 * sqrt(usual_count)
