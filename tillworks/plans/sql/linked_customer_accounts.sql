WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, if(contains(email, '@'), lower(trim(email, ' ')), NULL) AS address
    FROM (
        SELECT customer_id, email FROM shop_customers
        UNION SELECT customer_id, email FROM customer_updates
    )
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT one.customer_id, other.customer_id AS linked
    FROM addresses one JOIN addresses other USING (address)
),
reachable(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM addresses
    UNION SELECT origin, linked FROM reachable JOIN links USING (customer_id) WHERE origin < linked
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reachable GROUP BY ALL)
