SELECT texts[1] AS item_id, texts[2] AS order_id, texts[3] AS product_id, quantity,
       doubles[5] AS unit_price, texts[6] AS category
FROM checked_lines
WHERE feed = 'order_items' AND outcome = 'accepted'
