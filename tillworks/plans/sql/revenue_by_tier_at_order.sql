SELECT year_month, customer_tier, count(*) AS order_count, round(sum(net_amount), 4) AS net_revenue
FROM order_versions o
LEFT JOIN history h
       ON h.customer_id = o.customer_id
      AND day >= coalesce(valid_from, DATE '-infinity')
      AND day < coalesce(valid_to, DATE 'infinity')
WHERE day IS NOT NULL
GROUP BY ALL
