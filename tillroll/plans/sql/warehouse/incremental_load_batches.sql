,
files AS (
  SELECT DISTINCT source_file,
    CAST(try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS d
  FROM ticket_lines),
batch_of AS (SELECT source_file, dense_rank() OVER (ORDER BY d NULLS LAST) AS batch_no FROM files),
sales_keys AS (
  SELECT t.ticket_id, t.sale_date, (CASE WHEN regexp_full_match(t.sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t.sale_date, '%Y-%m-%d') AS DATE) END) AS day, b.batch_no
  FROM ticket_lines t JOIN batch_of b ON t.source_file = b.source_file
  WHERE (CASE WHEN regexp_full_match(t.sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t.sale_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL),
added AS (
  SELECT 'sales_fact' AS table_name, batch_no, count(*) AS n FROM (SELECT min(batch_no) AS batch_no FROM sales_keys GROUP BY ticket_id, sale_date) GROUP BY batch_no
  UNION ALL SELECT 'date_dim', batch_no, count(*) FROM (SELECT min(batch_no) AS batch_no FROM sales_keys GROUP BY day) GROUP BY batch_no
  UNION ALL SELECT 'currency_dim' AS table_name, 1 AS batch_no, count(*) AS n FROM currency_dim
  UNION ALL SELECT 'product_type_dim' AS table_name, 1 AS batch_no, count(*) AS n FROM product_type_dim
  UNION ALL SELECT 'category_dim' AS table_name, 1 AS batch_no, count(*) AS n FROM category_dim
  UNION ALL SELECT 'channel_dim' AS table_name, 1 AS batch_no, count(*) AS n FROM channel_dim
  UNION ALL SELECT 'label_dim' AS table_name, 1 AS batch_no, count(*) AS n FROM label_dim
  UNION ALL SELECT 'product_dim' AS table_name, 1 AS batch_no, count(*) AS n FROM product_dim
  UNION ALL SELECT 'product_channel_dim' AS table_name, 1 AS batch_no, count(*) AS n FROM product_channel_dim
  UNION ALL SELECT 'color_dim' AS table_name, 1 AS batch_no, count(*) AS n FROM color_dim)
SELECT CAST(g.batch_no AS INTEGER) AS batch_no, t.table_name, CAST(coalesce(a.n, 0) AS BIGINT) AS rows_added,
  CAST(sum(coalesce(a.n, 0)) OVER (PARTITION BY t.table_name ORDER BY g.batch_no) AS BIGINT) AS row_count
FROM (SELECT greatest(coalesce(max(batch_no), 0), 1) AS n FROM batch_of) nb,
  range(1, nb.n + 1) g(batch_no),
  (VALUES ('currency_dim', 0), ('product_type_dim', 1), ('category_dim', 2), ('channel_dim', 3), ('label_dim', 4), ('product_dim', 5), ('product_channel_dim', 6), ('color_dim', 7), ('date_dim', 8), ('sales_fact', 9)) t(table_name, pos)
LEFT JOIN added a ON a.table_name = t.table_name AND a.batch_no = g.batch_no
