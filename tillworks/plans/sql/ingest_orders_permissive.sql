SELECT texts[1] AS order_id, texts[2] AS customer_id, texts[3] AS order_date, texts[4] AS status,
       doubles[5] AS total_amount, doubles[6] AS discount_pct
FROM typed_lines
WHERE feed = 'orders' AND well_quoted AND texts[1] IS NOT NULL
