WITH frames AS (
    SELECT country, customer_id, day, CAST(unnest(range(8)) AS INTEGER) AS days_later
    FROM placed JOIN clean_customers USING (customer_id)
    WHERE day IS NOT NULL
)
SELECT country, day + days_later AS activity_date,
       count(DISTINCT customer_id) FILTER (days_later = 0) AS daily_customers,
       count(DISTINCT customer_id) AS rolling_7d_customers
FROM frames
GROUP BY ALL
HAVING daily_customers > 0
