-- Common table expressions that the other files of this folder build on. DuckDB dialect.
-- They are written for plainness, not for scale: the plans are tested against them.
WITH
calendar AS (
    SELECT spelling, CAST(try_strptime(spelling, ['%Y-%m-%d', '%d/%m/%Y']) AS DATE) AS day
    FROM (
        SELECT order_date AS spelling FROM shop_orders
        UNION SELECT signup_date FROM shop_customers
        UNION SELECT return_date FROM shop_returns
        UNION SELECT order_date FROM order_updates
    )
    WHERE regexp_full_match(spelling, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND NOT contains(spelling, '0000')
),
distinct_orders AS (
    SELECT order_id, customer_id, CAST(day AS VARCHAR) AS order_date, status, total_amount,
           discount_pct, total_amount < 0 AS is_negative_amount, day,
           total_amount * (1 - discount_pct / 100) AS net_amount
    FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN calendar ON spelling = o.order_date
),
placed AS (
    SELECT * FROM distinct_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
clean_orders AS (SELECT * EXCLUDE (day, net_amount) FROM placed),
order_versions AS (
    SELECT DISTINCT order_id, customer_id, day, total_amount, discount_pct, net_amount,
                    left(order_date, 7) AS year_month
    FROM placed
),
order_days AS (SELECT order_id, min(day) AS day FROM placed WHERE day IS NOT NULL GROUP BY ALL),
clean_items AS (SELECT DISTINCT * FROM shop_order_items WHERE item_id IS NOT NULL),
clean_customers AS (
    SELECT customer_id, CAST(day AS VARCHAR) AS signup_date, country,
           lower(customer_tier) AS customer_tier, email
    FROM (SELECT DISTINCT * FROM shop_customers) c LEFT JOIN calendar ON spelling = c.signup_date
    WHERE customer_id IS NOT NULL
),
clean_returns AS (
    SELECT return_id, order_id, CAST(day AS VARCHAR) AS return_date, reason, refund_amount
    FROM (SELECT DISTINCT * FROM shop_returns) r LEFT JOIN calendar ON spelling = r.return_date
    WHERE return_id IS NOT NULL
),
refunds AS (SELECT DISTINCT return_id, order_id, refund_amount FROM clean_returns),
profiles AS (
    SELECT customer_id, country, customer_tier
    FROM clean_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY country DESC NULLS LAST, customer_tier DESC NULLS LAST
    ) = 1
),
enriched AS (
    SELECT order_id, customer_id, order_date, status, total_amount, discount_pct,
           is_negative_amount, signup_date, country, customer_tier, email, item_id, product_id,
           quantity, unit_price, category, net_amount
    FROM placed JOIN clean_customers USING (customer_id) JOIN clean_items USING (order_id)
),
enriched_by_month AS (
    SELECT *, CAST(order_date[1:4] AS INTEGER) AS year, CAST(order_date[6:7] AS INTEGER) AS month
    FROM enriched
),
orphans AS (SELECT * FROM clean_items ANTI JOIN placed USING (order_id)),
latest_orders AS (
    SELECT * FROM placed
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY day DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST,
                 customer_id DESC
    ) = 1
),
facts AS (
    SELECT order_id, customer_id, order_date, net_amount, country, customer_tier,
           (SELECT count(DISTINCT item_id) FROM clean_items i WHERE i.order_id = o.order_id)
               AS item_count,
           (SELECT count(DISTINCT return_id) FROM refunds r WHERE r.order_id = o.order_id)
               AS return_count,
           round(coalesce(
               (SELECT sum(refund_amount) FROM refunds r WHERE r.order_id = o.order_id), 0
           ), 4) AS refund_total
    FROM latest_orders o LEFT JOIN profiles USING (customer_id)
),
spend_ranks AS (
    SELECT *, CAST(dense_rank() OVER (
        PARTITION BY country ORDER BY lifetime_net_spend DESC NULLS LAST
    ) AS INTEGER) AS spend_rank
    FROM (
        SELECT country, customer_id, round(sum(net_amount), 4) AS lifetime_net_spend
        FROM enriched GROUP BY ALL
    )
),
revenue_shares AS (
    SELECT *, round(
        category_revenue
        / nullif(round(sum(category_revenue) OVER (PARTITION BY year_month), 4), 0) * 100, 2
    ) AS revenue_share_pct
    FROM (
        SELECT left(order_date, 7) AS year_month, category,
               round(sum(net_amount), 4) AS category_revenue
        FROM enriched GROUP BY ALL
    )
),
flagged AS (
    SELECT order_id, return_id, return_date, reason, refund_amount, customer_id, country,
           customer_tier, category, net_amount, refund_amount > net_amount AS refund_exceeds_order
    FROM clean_returns JOIN enriched USING (order_id)
),
top_refunds AS (
    SELECT customer_id, round(sum(refund_amount), 4) AS total_refund_amount
    FROM flagged GROUP BY ALL
    ORDER BY total_refund_amount DESC NULLS LAST, customer_id LIMIT 10
),
basket_lines AS (
    SELECT DISTINCT order_id, product_id FROM clean_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
distinct_updates AS (
    SELECT u.* REPLACE (CAST(day AS VARCHAR) AS order_date)
    FROM (SELECT DISTINCT * FROM order_updates) u LEFT JOIN calendar ON spelling = u.order_date
),
winners AS (
    SELECT * FROM distinct_updates
    WHERE order_id IS NOT NULL AND (is_deleted OR customer_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
updated_orders AS (
    SELECT order_id, customer_id, order_date, status, total_amount, discount_pct,
           total_amount < 0 AS is_negative_amount, update_id AS last_update_id
    FROM winners WHERE NOT is_deleted
),
current_orders AS (
    SELECT *, NULL::BIGINT AS last_update_id FROM clean_orders ANTI JOIN winners USING (order_id)
    UNION ALL SELECT * FROM updated_orders
),
daily_states AS (
    SELECT *, NULL::DATE AS valid_from FROM profiles
    UNION ALL (
        SELECT customer_id, country, lower(customer_tier), CAST(changed_at AS DATE) AS valid_from
        FROM customer_updates WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, valid_from ORDER BY changed_at DESC, update_id DESC
        ) = 1
    )
),
state_changes AS (
    SELECT * FROM daily_states
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER timeline = 1
         OR country IS DISTINCT FROM lag(country) OVER timeline
         OR customer_tier IS DISTINCT FROM lag(customer_tier) OVER timeline
),
history AS (
    SELECT customer_id, CAST(row_number() OVER versions AS INTEGER) AS version_no, country,
           customer_tier, valid_from, lead(valid_from) OVER versions AS valid_to
    FROM state_changes
    WINDOW versions AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
),
feeds(feed, header) AS (
    VALUES ('orders', 'order_id,customer_id,order_date,status,total_amount,discount_pct'),
           ('order_items', 'item_id,order_id,product_id,quantity,unit_price,category'),
           ('customers', 'customer_id,signup_date,country,customer_tier,email'),
           ('returns', 'return_id,order_id,return_date,reason,refund_amount')
),
split_lines AS (
    SELECT l.*, len(string_split(header, ',')) AS width,
           l.line_no > 1 AND replace(l.line_text, ' ', '') <> '' AS is_data,
           coalesce(lower(first_line.line_text) = header, false) AS header_ok,
           regexp_full_match(l.line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
           [
               nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(l.line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] AS texts
    FROM csv_lines l
    JOIN feeds USING (feed)
    LEFT JOIN (FROM csv_lines WHERE line_no = 1) first_line ON first_line.file_name = l.file_name
),
typed_lines AS (
    SELECT *,
           [
               if(regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
                  TRY_CAST(x AS DOUBLE), NULL)
               FOR x IN texts
           ] AS doubles,
           if(regexp_full_match(texts[4], ' *[+-]?[0-9]+ *'), TRY_CAST(texts[4] AS INTEGER), NULL)
               AS quantity
    FROM split_lines WHERE is_data
),
checked_lines AS (
    SELECT *, CASE
        WHEN NOT header_ok THEN 'bad_header'
        WHEN NOT well_quoted OR len(texts) <> width THEN 'malformed'
        WHEN texts[1] IS NULL THEN 'null_key'
        WHEN feed = 'orders' AND texts[5] NOTNULL AND doubles[5] ISNULL THEN 'bad_cast:total_amount'
        WHEN feed = 'orders' AND texts[6] NOTNULL AND doubles[6] ISNULL THEN 'bad_cast:discount_pct'
        WHEN feed = 'order_items' AND texts[4] NOTNULL AND quantity ISNULL THEN 'bad_cast:quantity'
        WHEN feed = 'order_items' AND texts[5] NOTNULL AND doubles[5] ISNULL
            THEN 'bad_cast:unit_price'
        WHEN feed = 'returns' AND texts[5] NOTNULL AND doubles[5] ISNULL
            THEN 'bad_cast:refund_amount'
        ELSE 'accepted'
    END AS outcome
    FROM typed_lines
)
