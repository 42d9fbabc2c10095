SELECT year, month,
       if(row_number() OVER (ORDER BY year NULLS LAST, month) <= count(*) OVER () // 2, 1, 2)
           AS written_by_run,
       row_count, order_count
FROM (
    SELECT year, month, count(*) AS row_count, count(DISTINCT order_id) AS order_count
    FROM enriched_by_month GROUP BY ALL
)
