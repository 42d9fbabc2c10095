WITH accepted AS (SELECT * FROM checked_lines WHERE outcome = 'accepted'),
drop_calendar AS (
    SELECT spelling, CAST(try_strptime(spelling, ['%Y-%m-%d', '%d/%m/%Y']) AS DATE) AS day
    FROM (SELECT texts[2] AS spelling FROM accepted UNION SELECT texts[3] FROM accepted)
    WHERE regexp_full_match(spelling, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND NOT contains(spelling, '0000')
),
o(order_id, customer_id, ordered, status, total_amount, discount_pct) AS (
    SELECT DISTINCT texts[1], texts[2], texts[3], texts[4], doubles[5], doubles[6]
    FROM accepted WHERE feed = 'orders'
),
c(customer_id, signed_up, country, tier, email) AS (
    SELECT DISTINCT texts[1], texts[2], texts[3], texts[4], texts[5]
    FROM accepted WHERE feed = 'customers'
),
i(item_id, order_id, product_id, quantity, unit_price, category) AS (
    SELECT DISTINCT texts[1], texts[2], texts[3], quantity, doubles[5], texts[6]
    FROM accepted WHERE feed = 'order_items'
)
SELECT order_id, customer_id, CAST(order_day.day AS VARCHAR) AS order_date, status, total_amount,
       discount_pct, total_amount < 0 AS is_negative_amount,
       CAST(signup_day.day AS VARCHAR) AS signup_date, country, lower(tier) AS customer_tier, email,
       item_id, product_id, quantity, unit_price, category,
       total_amount * (1 - discount_pct / 100) AS net_amount,
       CAST(year(order_day.day) AS INTEGER) AS year, CAST(month(order_day.day) AS INTEGER) AS month
FROM o JOIN c USING (customer_id) JOIN i USING (order_id)
LEFT JOIN drop_calendar order_day ON order_day.spelling = ordered
LEFT JOIN drop_calendar signup_day ON signup_day.spelling = signed_up
