WITH measures AS (
    SELECT customer_id, CAST(DATE '2026-07-01' - max(day) AS INTEGER) AS recency_days,
           count(*) AS frequency, round(coalesce(sum(net_amount), 0), 4) AS monetary
    FROM order_versions WHERE day < DATE '2026-07-01' GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM measures
