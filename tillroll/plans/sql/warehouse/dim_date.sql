SELECT * FROM date_dim
