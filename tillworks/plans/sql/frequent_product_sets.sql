WITH baskets AS (
    SELECT count(DISTINCT order_id) AS total, greatest(5, ceil(total / 2000)) AS needed
    FROM basket_lines
),
twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS products
    FROM basket_lines a JOIN basket_lines b USING (order_id) WHERE b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= (SELECT needed FROM baskets)
),
threes(order_id, products) AS (
    SELECT order_id, list_append(products, product_id)
    FROM twos JOIN basket_lines USING (order_id) WHERE product_id > products[2]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (SELECT needed FROM baskets)
),
fours(order_id, products) AS (
    SELECT order_id, list_append(products, product_id)
    FROM threes JOIN basket_lines USING (order_id) WHERE product_id > products[3]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (SELECT needed FROM baskets)
)
SELECT products, CAST(len(products) AS INTEGER) AS set_size, count(*) AS order_count,
       count(*) / (SELECT total FROM baskets) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY products
