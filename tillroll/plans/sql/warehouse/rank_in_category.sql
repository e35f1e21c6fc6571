SELECT * FROM rank_in_category
