SELECT *, CAST(dense_rank() OVER (
    PARTITION BY country ORDER BY lifetime_net_spend DESC NULLS LAST
) AS INTEGER) AS spend_rank
FROM (
    SELECT country, customer_id, round(sum(net_amount), 4) AS lifetime_net_spend
    FROM (
        SELECT DISTINCT country, customer_id, order_id, total_amount, discount_pct, net_amount
        FROM enriched
    )
    GROUP BY ALL
)
