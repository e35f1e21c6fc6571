,
older_fact AS (
  SELECT CAST(CAST(CAST(('0x' || substr(md5(CAST(uid || sale_date AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(uid || sale_date AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS id FROM ticket_lines WHERE uid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uid || sale_date ORDER BY source_file, row_idx) = 1),
older_date AS (
  SELECT DISTINCT CAST(CAST(CAST(('0x' || substr(md5(CAST(y || m || d AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(y || m || d AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS id FROM (
    SELECT p[-3] AS y, p[-2] AS m, p[-1] AS d, len(p) AS n FROM (
      SELECT string_split(regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\.csv$', ''), '_') AS p
      FROM (SELECT DISTINCT source_file FROM ticket_lines)))
  WHERE n >= 3 AND regexp_full_match(y, '[0-9]+') AND regexp_full_match(m, '[0-9]+') AND regexp_full_match(d, '[0-9]+')
    AND try_strptime(y || '-' || m || '-' || d, '%Y-%m-%d') IS NOT NULL)
SELECT 'currency_dim' AS table_name, count(*) AS row_count FROM currency_dim UNION ALL SELECT 'product_type_dim' AS table_name, count(*) AS row_count FROM product_type_dim UNION ALL SELECT 'category_dim' AS table_name, count(*) AS row_count FROM category_dim UNION ALL SELECT 'channel_dim' AS table_name, count(*) AS row_count FROM channel_dim UNION ALL SELECT 'label_dim' AS table_name, count(*) AS row_count FROM label_dim UNION ALL SELECT 'product_dim' AS table_name, count(*) AS row_count FROM product_dim UNION ALL SELECT 'product_channel_dim' AS table_name, count(*) AS row_count FROM product_channel_dim UNION ALL SELECT 'color_dim' AS table_name, count(*) AS row_count FROM color_dim UNION ALL SELECT 'date_dim' AS table_name, count(*) AS row_count FROM older_date UNION ALL SELECT 'sales_fact' AS table_name, count(*) AS row_count FROM older_fact
