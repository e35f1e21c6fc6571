SELECT * FROM label_dim
