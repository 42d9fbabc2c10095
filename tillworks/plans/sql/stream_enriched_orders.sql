SELECT * FROM enriched_by_month
