WITH members AS (
    SELECT customer_id, CAST(min(signup_date) AS DATE) AS signed_up,
           left(min(signup_date), 7) AS cohort_month
    FROM clean_customers WHERE signup_date IS NOT NULL GROUP BY customer_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', signed_up, day) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention
FROM members JOIN sizes USING (cohort_month) JOIN placed USING (customer_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
