SELECT * FROM top_refunds
