SELECT * FROM product_channel_dim
