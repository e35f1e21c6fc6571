SELECT (SELECT count(*) FROM currency_dim) AS currency_dim, (SELECT count(*) FROM product_type_dim) AS product_type_dim, (SELECT count(*) FROM category_dim) AS category_dim, (SELECT count(*) FROM channel_dim) AS channel_dim, (SELECT count(*) FROM label_dim) AS label_dim, (SELECT count(*) FROM product_dim) AS product_dim, (SELECT count(*) FROM product_channel_dim) AS product_channel_dim, (SELECT count(*) FROM color_dim) AS color_dim, (SELECT count(*) FROM date_dim) AS date_dim, (SELECT count(*) FROM sales_fact) AS sales_fact
