WITH findings AS (
    SELECT 'null_customer_id' AS rule_name, count(*) AS rows_checked,
           count(*) FILTER (customer_id IS NULL) AS violations
    FROM enriched
    UNION ALL SELECT 'negative_net_amount', count(*), count(*) FILTER (net_amount < 0) FROM enriched
),
outcomes AS (
    SELECT *, CASE
        WHEN violations = 0 THEN 'pass'
        WHEN gate_mode = 'default' AND rule_name = 'negative_net_amount' THEN 'warn'
        ELSE 'fail'
    END AS outcome
    FROM (SELECT unnest(['default', 'strict']) AS gate_mode, * FROM findings)
)
SELECT *, bool_and(outcome <> 'fail') OVER (PARTITION BY gate_mode) AS published FROM outcomes
