SELECT CAST(changed_at AS DATE) AS change_date, count(*) AS update_count,
       count(*) FILTER (order_id IS NULL OR customer_id IS NULL) AS null_key_count,
       count(*) FILTER (order_date IS NULL) AS bad_date_count,
       count(*) FILTER (total_amount * (1 - discount_pct / 100) < 0) AS negative_net_count,
       10 * null_key_count > update_count AS alert
FROM distinct_updates
WHERE NOT is_deleted
GROUP BY change_date
