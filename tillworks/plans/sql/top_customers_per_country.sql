SELECT * FROM spend_ranks WHERE spend_rank <= 3
