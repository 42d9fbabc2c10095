WITH known AS (FROM placed SEMI JOIN clean_customers USING (customer_id)),
itemised AS (FROM known SEMI JOIN clean_items USING (order_id)),
stages(stage, order_date, net_amount) AS (
    SELECT 1, CAST(day AS VARCHAR), total_amount * (1 - discount_pct / 100)
    FROM shop_orders LEFT JOIN calendar ON spelling = order_date
    UNION ALL SELECT 2, order_date, net_amount FROM distinct_orders
    UNION ALL SELECT 3, order_date, net_amount FROM placed
    UNION ALL SELECT 4, order_date, net_amount FROM known
    UNION ALL SELECT 5, order_date, net_amount FROM itemised
    UNION ALL SELECT 6, order_date, net_amount
    FROM itemised JOIN clean_customers USING (customer_id)
    UNION ALL SELECT 7, order_date, net_amount FROM enriched
),
totals AS (
    SELECT left(order_date, 7) AS year_month,
           coalesce(sum(amount) FILTER (stage = 1), 0) AS raw,
           coalesce(sum(amount) FILTER (stage = 2), 0) AS once,
           coalesce(sum(amount) FILTER (stage = 3), 0) AS with_ids,
           coalesce(sum(amount) FILTER (stage = 4), 0) AS with_customer,
           coalesce(sum(amount) FILTER (stage = 5), 0) AS with_items,
           coalesce(sum(amount) FILTER (stage = 6), 0) AS per_account,
           coalesce(sum(amount) FILTER (stage = 7), 0) AS per_item
    FROM (SELECT *, if(isfinite(net_amount), net_amount, NULL) AS amount FROM stages)
    GROUP BY ALL
)
SELECT year_month, round(raw, 4) AS delivered, round(once - raw, 4) AS repeats,
       round(with_ids - once, 4) AS missing_ids,
       round(with_customer - with_ids, 4) AS unknown_customers,
       round(with_items - with_customer, 4) AS no_items,
       round(per_account - with_items, 4) AS further_accounts,
       round(per_item - per_account, 4) AS further_items, round(per_item, 4) AS enriched
FROM totals
