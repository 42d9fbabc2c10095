WITH numbers(feed, column_name, place) AS (
    VALUES ('orders', 'total_amount', 5), ('orders', 'discount_pct', 6),
           ('order_items', 'quantity', 4), ('order_items', 'unit_price', 5),
           ('returns', 'refund_amount', 5)
),
fields AS (
    SELECT feed, column_name, line_no, texts[place] AS text,
           if(if(column_name = 'quantity', quantity, doubles[place]) IS NULL, text, NULL) AS failing
    FROM numbers LEFT JOIN (FROM typed_lines WHERE well_quoted AND texts[1] NOTNULL) USING (feed)
)
SELECT feed, column_name, count(line_no) AS kept_rows,
       count(line_no) - count(text) AS missing_count, count(failing) AS nulled_count,
       first(failing ORDER BY uses DESC, failing) AS commonest_text
FROM (SELECT *, count(failing) OVER (PARTITION BY column_name, failing) AS uses FROM fields)
GROUP BY feed, column_name
