SELECT * FROM revenue_shares
