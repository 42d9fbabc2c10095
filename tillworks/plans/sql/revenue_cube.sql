SELECT CAST(grouping(year_month, country, customer_tier) AS INTEGER) AS rolled_up,
       year_month, country, customer_tier,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       round(sum(net_amount), 4) AS net_revenue
FROM order_versions LEFT JOIN profiles USING (customer_id)
GROUP BY CUBE (year_month, country, customer_tier)
HAVING count(*) > 0
