WITH sold AS (
    SELECT date_trunc('month', day) AS month, category, product_id,
           CAST(sum(quantity) AS BIGINT) AS units
    FROM clean_items JOIN order_days USING (order_id)
    WHERE product_id IS NOT NULL AND quantity > 0
    GROUP BY ALL
)
SELECT left(CAST(s.month AS VARCHAR), 7) AS year_month, s.category, s.product_id, s.units,
       CAST(row_number() OVER (
           PARTITION BY s.month, s.category ORDER BY s.units DESC, s.product_id
       ) AS INTEGER) AS units_rank,
       coalesce(earlier.units, 0) AS previous_units
FROM sold s
LEFT JOIN sold earlier
       ON earlier.month + INTERVAL 1 MONTH = s.month
      AND earlier.product_id = s.product_id
      AND earlier.category IS NOT DISTINCT FROM s.category
QUALIFY units_rank <= 5
