SELECT 'duplicate_key' AS rule, 'currency_dim' AS table_name, 'id' AS column_name, coalesce(CAST(id AS VARCHAR), '') AS value, count(*) AS rows FROM currency_dim GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key' AS rule, 'product_type_dim' AS table_name, 'id' AS column_name, coalesce(CAST(id AS VARCHAR), '') AS value, count(*) AS rows FROM product_type_dim GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key' AS rule, 'category_dim' AS table_name, 'id' AS column_name, coalesce(CAST(id AS VARCHAR), '') AS value, count(*) AS rows FROM category_dim GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key' AS rule, 'channel_dim' AS table_name, 'id' AS column_name, coalesce(CAST(id AS VARCHAR), '') AS value, count(*) AS rows FROM channel_dim GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key' AS rule, 'label_dim' AS table_name, 'id' AS column_name, coalesce(CAST(id AS VARCHAR), '') AS value, count(*) AS rows FROM label_dim GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key' AS rule, 'product_dim' AS table_name, 'id' AS column_name, coalesce(CAST(id AS VARCHAR), '') AS value, count(*) AS rows FROM product_dim GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key' AS rule, 'product_channel_dim' AS table_name, 'channel|product' AS column_name, coalesce(CAST(channel AS VARCHAR), '') || '|' || coalesce(CAST(product AS VARCHAR), '') AS value, count(*) AS rows FROM product_channel_dim GROUP BY channel, product HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key' AS rule, 'color_dim' AS table_name, 'id' AS column_name, coalesce(CAST(id AS VARCHAR), '') AS value, count(*) AS rows FROM color_dim GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key' AS rule, 'date_dim' AS table_name, 'id' AS column_name, coalesce(CAST(id AS VARCHAR), '') AS value, count(*) AS rows FROM date_dim GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key' AS rule, 'sales_fact' AS table_name, 'id|ticket_id' AS column_name, coalesce(CAST(id AS VARCHAR), '') || '|' || coalesce(CAST(ticket_id AS VARCHAR), '') AS value, count(*) AS rows FROM sales_fact GROUP BY id, ticket_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan_fk', 'category_dim', 'product_type', CAST(product_type AS VARCHAR), count(*) FROM category_dim WHERE product_type IS NOT NULL AND product_type NOT IN (SELECT id FROM product_type_dim WHERE id IS NOT NULL) GROUP BY product_type
UNION ALL
SELECT 'orphan_fk', 'product_dim', 'label', CAST(label AS VARCHAR), count(*) FROM product_dim WHERE label IS NOT NULL AND label NOT IN (SELECT id FROM label_dim WHERE id IS NOT NULL) GROUP BY label
UNION ALL
SELECT 'orphan_fk', 'product_dim', 'category', CAST(category AS VARCHAR), count(*) FROM product_dim WHERE category IS NOT NULL AND category NOT IN (SELECT id FROM category_dim WHERE id IS NOT NULL) GROUP BY category
UNION ALL
SELECT 'orphan_fk', 'product_channel_dim', 'channel', CAST(channel AS VARCHAR), count(*) FROM product_channel_dim WHERE channel IS NOT NULL AND channel NOT IN (SELECT id FROM channel_dim WHERE id IS NOT NULL) GROUP BY channel
UNION ALL
SELECT 'orphan_fk', 'product_channel_dim', 'product', CAST(product AS VARCHAR), count(*) FROM product_channel_dim WHERE product IS NOT NULL AND product NOT IN (SELECT id FROM product_dim WHERE id IS NOT NULL) GROUP BY product
UNION ALL
SELECT 'orphan_fk', 'color_dim', 'product', CAST(product AS VARCHAR), count(*) FROM color_dim WHERE product IS NOT NULL AND product NOT IN (SELECT id FROM product_dim WHERE id IS NOT NULL) GROUP BY product
UNION ALL
SELECT 'orphan_fk', 'color_dim', 'currency', CAST(currency AS VARCHAR), count(*) FROM color_dim WHERE currency IS NOT NULL AND currency NOT IN (SELECT id FROM currency_dim WHERE id IS NOT NULL) GROUP BY currency
UNION ALL
SELECT 'orphan_fk', 'sales_fact', 'currency', CAST(currency AS VARCHAR), count(*) FROM sales_fact WHERE currency IS NOT NULL AND currency NOT IN (SELECT id FROM currency_dim WHERE id IS NOT NULL) GROUP BY currency
UNION ALL
SELECT 'orphan_fk', 'sales_fact', 'date', CAST(date AS VARCHAR), count(*) FROM sales_fact WHERE date IS NOT NULL AND date NOT IN (SELECT id FROM date_dim WHERE id IS NOT NULL) GROUP BY date
UNION ALL
SELECT 'orphan_fk', 'sales_fact', 'product', CAST(product AS VARCHAR), count(*) FROM sales_fact WHERE product IS NOT NULL AND product NOT IN (SELECT id FROM color_dim WHERE id IS NOT NULL) GROUP BY product
