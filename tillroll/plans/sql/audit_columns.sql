-- Not-null and length violations among candidate rows, before a load.
WITH members AS (SELECT cloud_prod_id, unnest((CASE WHEN regexp_full_match(channel, '\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*,?\s*)?\]') THEN list_transform(regexp_extract_all(channel, '(?:''[^'']*''|"[^"]*")'), lambda s: s[2:-2]) END)) AS member FROM catalog_rows)
SELECT * FROM (
SELECT 'currency_dim' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (CAST(CAST(CAST(('0x' || substr(md5(CAST(currency AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(currency AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0))) IS NULL) AS rows FROM catalog_rows
UNION ALL
SELECT 'currency_dim' AS table_name, 'acronym' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (currency) IS NULL) AS rows FROM catalog_rows
UNION ALL
SELECT 'currency_dim', 'acronym', 'too_long', count(*) FILTER (WHERE length(replace(replace(coalesce(replace(replace(coalesce(currency, ''), '''', ''), '"', ''), ''), '''', ''), '"', '')) > 3) FROM catalog_rows
UNION ALL
SELECT 'product_type_dim' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (CAST(CAST(CAST(('0x' || substr(md5(CAST(product_type AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(product_type AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0))) IS NULL) AS rows FROM catalog_rows
UNION ALL
SELECT 'product_type_dim' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (product_type) IS NULL) AS rows FROM catalog_rows
UNION ALL
SELECT 'product_type_dim', 'name', 'too_long', count(*) FILTER (WHERE length(replace(replace(coalesce(replace(replace(coalesce(product_type, ''), '''', ''), '"', ''), ''), '''', ''), '"', '')) > 50) FROM catalog_rows
UNION ALL
SELECT 'category_dim' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (CAST(CAST(CAST(('0x' || substr(md5(CAST(category || product_type AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(category || product_type AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0))) IS NULL) AS rows FROM catalog_rows
UNION ALL
SELECT 'category_dim' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (category) IS NULL) AS rows FROM catalog_rows
UNION ALL
SELECT 'category_dim', 'name', 'too_long', count(*) FILTER (WHERE length(replace(replace(coalesce(replace(replace(coalesce(category, ''), '''', ''), '"', ''), ''), '''', ''), '"', '')) > 50) FROM catalog_rows
UNION ALL
SELECT 'label_dim' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (CAST(CAST(CAST(('0x' || substr(md5(CAST(label AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(label AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0))) IS NULL) AS rows FROM catalog_rows
UNION ALL
SELECT 'label_dim' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (label) IS NULL) AS rows FROM catalog_rows
UNION ALL
SELECT 'label_dim', 'name', 'too_long', count(*) FILTER (WHERE length(replace(replace(coalesce(replace(replace(coalesce(label, ''), '''', ''), '"', ''), ''), '''', ''), '"', '')) > 50) FROM catalog_rows
UNION ALL
SELECT 'product_dim' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (cloud_prod_id) IS NULL) AS rows FROM catalog_rows
UNION ALL
SELECT 'product_dim', 'id', 'too_long', count(*) FILTER (WHERE length(replace(replace(coalesce(cloud_prod_id, ''), '''', ''), '"', '')) > 36) FROM catalog_rows
UNION ALL
SELECT 'color_dim' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (right(uid, 36)) IS NULL) AS rows FROM catalog_rows
UNION ALL
SELECT 'color_dim', 'id', 'too_long', count(*) FILTER (WHERE length(replace(replace(coalesce(right(uid, 36), ''), '''', ''), '"', '')) > 36) FROM catalog_rows
UNION ALL
SELECT 'color_dim' AS table_name, 'offline_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (product_id) IS NULL) AS rows FROM catalog_rows
UNION ALL
SELECT 'color_dim', 'offline_id', 'too_long', count(*) FILTER (WHERE length(replace(replace(coalesce(product_id, ''), '''', ''), '"', '')) > 36) FROM catalog_rows
UNION ALL
SELECT 'color_dim' AS table_name, 'short_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (short_id) IS NULL) AS rows FROM catalog_rows
UNION ALL
SELECT 'color_dim', 'short_id', 'too_long', count(*) FILTER (WHERE length(replace(replace(coalesce(short_id, ''), '''', ''), '"', '')) > 12) FROM catalog_rows
UNION ALL
SELECT 'color_dim', 'pre_build_id', 'too_long', count(*) FILTER (WHERE length(replace(replace(coalesce(prebuild_id, ''), '''', ''), '"', '')) > 36) FROM catalog_rows
UNION ALL
SELECT 'color_dim' AS table_name, 'product' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (cloud_prod_id) IS NULL) AS rows FROM catalog_rows
UNION ALL
SELECT 'color_dim', 'product', 'too_long', count(*) FILTER (WHERE length(replace(replace(coalesce(cloud_prod_id, ''), '''', ''), '"', '')) > 36) FROM catalog_rows
UNION ALL
SELECT 'channel_dim' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (CAST(CAST(CAST(('0x' || substr(md5(CAST(member AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(member AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0))) IS NULL) AS rows FROM members
UNION ALL
SELECT 'channel_dim' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (member) IS NULL) AS rows FROM members
UNION ALL
SELECT 'channel_dim', 'name', 'too_long', count(*) FILTER (WHERE length(replace(replace(coalesce(replace(replace(coalesce(member, ''), '''', ''), '"', ''), ''), '''', ''), '"', '')) > 50) FROM members
UNION ALL
SELECT 'product_channel_dim' AS table_name, 'channel' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (CAST(CAST(CAST(('0x' || substr(md5(CAST(member AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(member AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0))) IS NULL) AS rows FROM members
UNION ALL
SELECT 'product_channel_dim' AS table_name, 'product' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (cloud_prod_id) IS NULL) AS rows FROM members
UNION ALL
SELECT 'product_channel_dim', 'product', 'too_long', count(*) FILTER (WHERE length(replace(replace(coalesce(replace(replace(coalesce(cloud_prod_id, ''), '''', ''), '"', ''), ''), '''', ''), '"', '')) > 36) FROM members
UNION ALL
SELECT 'date_dim' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (CAST(CAST(CAST(('0x' || substr(md5(CAST(strftime((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(strftime((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0))) IS NULL) AS rows FROM ticket_lines
UNION ALL
SELECT 'date_dim' AS table_name, 'year' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (year((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END))) IS NULL) AS rows FROM ticket_lines
UNION ALL
SELECT 'date_dim' AS table_name, 'month' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (month((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END))) IS NULL) AS rows FROM ticket_lines
UNION ALL
SELECT 'date_dim' AS table_name, 'day' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (day((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END))) IS NULL) AS rows FROM ticket_lines
UNION ALL
SELECT 'sales_fact' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (CAST(CAST(CAST(('0x' || substr(md5(CAST(CAST(ticket_id AS VARCHAR) || sale_date AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(CAST(ticket_id AS VARCHAR) || sale_date AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0))) IS NULL) AS rows FROM ticket_lines
UNION ALL
SELECT 'sales_fact' AS table_name, 'sales' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE (sales) IS NULL) AS rows FROM ticket_lines
) WHERE rows > 0
