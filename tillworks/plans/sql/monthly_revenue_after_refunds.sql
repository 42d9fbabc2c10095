WITH bookings AS (
    SELECT year_month, net_amount AS sold, NULL AS paid FROM order_versions
    UNION ALL
    SELECT left(return_date, 7), NULL, refund_amount
    FROM (SELECT DISTINCT * EXCLUDE (reason) FROM clean_returns) SEMI JOIN placed USING (order_id)
),
months AS (
    SELECT year_month, coalesce(sum(sold), 0) AS sold, coalesce(sum(paid), 0) AS paid
    FROM bookings GROUP BY ALL
)
SELECT year_month, round(sold, 4) AS net_revenue, round(paid, 4) AS refunds,
       round(sold - paid, 4) AS kept_revenue,
       (
           SELECT round(sum(earlier.sold - earlier.paid), 4) FROM months earlier
           WHERE earlier.year_month <= months.year_month
       ) AS running_kept_revenue
FROM months
