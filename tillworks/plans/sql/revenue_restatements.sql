WITH both_tables AS (
    SELECT *, true AS is_before, order_id IN (SELECT order_id FROM winners) AS is_changed
    FROM clean_orders
    UNION ALL BY NAME
    SELECT *, false AS is_before, last_update_id IS NOT NULL AS is_changed FROM current_orders
)
SELECT *, round(net_after - net_before, 4) AS net_change
FROM (
    SELECT left(order_date, 7) AS year_month,
           count(*) FILTER (is_before) AS rows_before,
           count(*) FILTER (is_before AND is_changed) AS rows_removed,
           count(*) FILTER (NOT is_before AND is_changed) AS rows_added,
           round(coalesce(sum(net) FILTER (is_before AND isfinite(net)), 0), 4) AS net_before,
           round(coalesce(sum(net) FILTER (NOT is_before AND isfinite(net)), 0), 4) AS net_after
    FROM (SELECT *, total_amount * (1 - discount_pct / 100) AS net FROM both_tables)
    GROUP BY ALL
)
