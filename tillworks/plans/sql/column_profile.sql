WITH cells AS (
    SELECT 'shop_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'shop_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_order_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'shop_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'shop_returns', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_returns)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT table_name, column_name, data_type <> 'VARCHAR' AS is_number,
           cells.table_name IS NOT NULL AS is_row, cell,
           if(is_number, NULL, cell) AS text,
           if(is_number, TRY_CAST(cell AS DOUBLE), NULL) AS number
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN ('shop_orders', 'shop_order_items', 'shop_customers', 'shop_returns')
)
SELECT table_name, column_name,
       count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND cell IS NULL) AS null_count,
       count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
       CAST(max(length(text)) AS INTEGER) AS max_length,
       min(number) AS min_value, max(number) AS max_value,
       if(is_number, count(*) FILTER (number < 0), NULL) AS negative_count
FROM typed
GROUP BY table_name, column_name, is_number
