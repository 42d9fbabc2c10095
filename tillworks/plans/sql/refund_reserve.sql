WITH sales AS (FROM latest_orders WHERE day < DATE '2026-07-01' AND day <> DATE '1970-01-01'),
months AS (
    SELECT left(order_date, 7) AS year_month, date_diff('month', day, DATE '2026-07-01') AS age,
           round(coalesce(sum(net_amount) FILTER (isfinite(net_amount)), 0), 4) AS net_revenue
    FROM sales GROUP BY ALL
),
paid AS (
    SELECT left(order_date, 7) AS year_month, refund_amount,
           greatest(date_diff('month', day, CAST(return_date AS DATE)), 0) AS delay
    FROM (SELECT DISTINCT return_id, order_id, return_date, refund_amount FROM clean_returns)
    JOIN sales USING (order_id)
    WHERE return_date < '2026-07-01' AND return_date <> '1970-01-01' AND isfinite(refund_amount)
),
parts AS (
    SELECT d.delay,
           (SELECT sum(refund_amount) FROM paid WHERE paid.delay = d.delay)
           / nullif((SELECT sum(net_revenue) FROM months WHERE age > d.delay), 0) AS part
    FROM (SELECT DISTINCT delay FROM paid) d
)
SELECT year_month, net_revenue,
       round(coalesce(
           (SELECT sum(refund_amount) FROM paid WHERE paid.year_month = m.year_month), 0
       ), 4) AS refunds_so_far,
       round(coalesce(net_revenue * (SELECT sum(part) FROM parts WHERE delay >= m.age), 0), 4)
           AS reserve
FROM months m
