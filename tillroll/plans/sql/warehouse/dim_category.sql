SELECT * FROM category_dim
