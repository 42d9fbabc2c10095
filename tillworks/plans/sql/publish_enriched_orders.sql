SELECT year, month, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       round(sum(net_amount), 4) AS net_amount_sum
FROM enriched_by_month
GROUP BY ALL
