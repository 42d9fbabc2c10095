SELECT *, row_number() OVER best_first AS revenue_rank,
       sum(revenue) OVER best_first / sum(revenue) OVER () AS cumulative_share
FROM (
    SELECT product_id, round(sum(quantity * unit_price), 4) AS revenue
    FROM clean_items SEMI JOIN placed USING (order_id)
    WHERE product_id IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY ALL
)
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
