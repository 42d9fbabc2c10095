SELECT table_name,
       CASE
           WHEN spelling IS NULL THEN 'missing'
           WHEN day IS NULL THEN 'invalid'
           WHEN spelling = CAST(day AS VARCHAR) THEN 'iso'
           ELSE 'day_first'
       END AS date_form,
       count(*) AS row_count, min(day) AS min_date, max(day) AS max_date
FROM (
    SELECT 'shop_orders' AS table_name, order_date AS spelling FROM shop_orders
    UNION ALL SELECT 'shop_customers', signup_date FROM shop_customers
    UNION ALL SELECT 'shop_returns', return_date FROM shop_returns
) LEFT JOIN calendar USING (spelling)
GROUP BY ALL
