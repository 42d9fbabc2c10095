WITH dated AS (FROM order_versions WHERE day NOT IN (DATE '1970-01-01', DATE '2099-12-31'))
SELECT year_month, if(year_month = first_month, 'new', 'returning') AS buyer_kind,
       count(DISTINCT customer_id) AS customer_count, round(sum(net_amount), 4) AS net_revenue
FROM dated
JOIN (SELECT customer_id, min(year_month) AS first_month FROM dated GROUP BY ALL)
    USING (customer_id)
GROUP BY ALL
