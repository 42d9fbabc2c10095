SELECT category, customer_tier, count(DISTINCT order_id) AS order_count,
       count(DISTINCT return_id) AS return_count, return_count / order_count AS return_rate
FROM enriched LEFT JOIN clean_returns USING (order_id)
GROUP BY category, customer_tier
