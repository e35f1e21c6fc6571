SELECT * FROM color_dim
