SELECT * FROM product_type_dim
