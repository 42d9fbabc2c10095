SELECT customer_id, o.* EXCLUDE (customer_id), c.* EXCLUDE (customer_id)
FROM clean_orders o JOIN clean_customers c USING (customer_id)
