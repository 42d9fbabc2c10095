SELECT customer_id, round(sum(refund_amount), 4) AS total_refund_amount
FROM (SELECT DISTINCT return_id, customer_id, refund_amount FROM flagged)
GROUP BY ALL
ORDER BY total_refund_amount DESC NULLS LAST, customer_id
LIMIT 10
