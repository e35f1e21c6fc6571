SELECT 'currency_dim' AS table_name, count(*) AS row_count FROM currency_dim UNION ALL SELECT 'product_type_dim' AS table_name, count(*) AS row_count FROM product_type_dim UNION ALL SELECT 'category_dim' AS table_name, count(*) AS row_count FROM category_dim UNION ALL SELECT 'channel_dim' AS table_name, count(*) AS row_count FROM channel_dim UNION ALL SELECT 'label_dim' AS table_name, count(*) AS row_count FROM label_dim UNION ALL SELECT 'product_dim' AS table_name, count(*) AS row_count FROM product_dim UNION ALL SELECT 'product_channel_dim' AS table_name, count(*) AS row_count FROM product_channel_dim UNION ALL SELECT 'color_dim' AS table_name, count(*) AS row_count FROM color_dim UNION ALL SELECT 'date_dim' AS table_name, count(*) AS row_count FROM date_dim UNION ALL SELECT 'sales_fact' AS table_name, count(*) AS row_count FROM sales_fact
