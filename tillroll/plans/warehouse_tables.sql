-- Built from the landed catalog_rows and ticket_lines, as a full load would.
WITH
currency_dim AS (
  SELECT DISTINCT CAST(CAST(CAST(('0x' || substr(md5(CAST(currency AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(currency AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS id, replace(replace(coalesce(currency, ''), '''', ''), '"', '') AS acronym
  FROM catalog_rows WHERE currency IS NOT NULL),
product_type_dim AS (
  SELECT DISTINCT CAST(CAST(CAST(('0x' || substr(md5(CAST(product_type AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(product_type AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS id, replace(replace(coalesce(product_type, ''), '''', ''), '"', '') AS name
  FROM catalog_rows WHERE product_type IS NOT NULL),
label_dim AS (
  SELECT DISTINCT CAST(CAST(CAST(('0x' || substr(md5(CAST(label AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(label AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS id, replace(replace(coalesce(label, ''), '''', ''), '"', '') AS name
  FROM catalog_rows WHERE label IS NOT NULL),
category_dim AS (
  SELECT CAST(CAST(CAST(('0x' || substr(md5(CAST(category || product_type AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(category || product_type AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS id, replace(replace(coalesce(category, ''), '''', ''), '"', '') AS name, CAST(CAST(CAST(('0x' || substr(md5(CAST(product_type AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(product_type AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS product_type
  FROM catalog_rows WHERE category IS NOT NULL AND product_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY category || product_type ORDER BY source_file, row_idx) = 1),
channel_members AS (
  SELECT cloud_prod_id, unnest((CASE WHEN regexp_full_match(channel, '\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*,?\s*)?\]') THEN list_transform(regexp_extract_all(channel, '(?:''[^'']*''|"[^"]*")'), lambda s: s[2:-2]) END)) AS member FROM catalog_rows),
channel_dim AS (
  SELECT DISTINCT CAST(CAST(CAST(('0x' || substr(md5(CAST(member AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(member AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS id, replace(replace(coalesce(member, ''), '''', ''), '"', '') AS name FROM channel_members),
product_channel_dim AS (
  SELECT DISTINCT CAST(CAST(CAST(('0x' || substr(md5(CAST(member AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(member AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS channel, replace(replace(coalesce(cloud_prod_id, ''), '''', ''), '"', '') AS product FROM channel_members),
product_dim AS (
  SELECT cloud_prod_id AS id, replace(replace(coalesce(title, ''), '''', ''), '"', '') AS title, replace(replace(coalesce(subtitle, ''), '''', ''), '"', '') AS subtitle,
    replace(replace(coalesce(short_description, ''), '''', ''), '"', '') AS short_description, sale AS discount, (CASE WHEN regexp_full_match(regexp_extract(rating, '^\s*(\S+)', 1), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_extract(rating, '^\s*(\S+)', 1) AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END) AS rating,
    customizable, extended_sizing, gift_card, jersey, nba, nfl, sustainable, replace(replace(coalesce(prod_url, ''), '''', ''), '"', '') AS url,
    CAST(CAST(CAST(('0x' || substr(md5(CAST(label AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(label AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS label, CAST(CAST(CAST(('0x' || substr(md5(CAST(category || product_type AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(category || product_type AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS category
  FROM catalog_rows
  QUALIFY row_number() OVER (PARTITION BY cloud_prod_id ORDER BY source_file, row_idx) = 1),
color_dim AS (
  SELECT right(uid, 36) AS id, product_id AS offline_id, short_id, cloud_prod_id = right(uid, 36) AS is_main,
    replace(replace(coalesce(color_description, ''), '''', ''), '"', '') AS description, color_num,
    TRY_CAST(round(TRY_CAST(color_full_price AS DECIMAL(38,10)), 0) AS INTEGER) AS full_price,
    TRY_CAST(round(TRY_CAST(color_current_price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS current_price, color_in_stock AS in_stock, coming_soon, best_seller,
    excluded, launch, member_exclusive, replace(replace(coalesce(prebuild_id, ''), '''', ''), '"', '') AS pre_build_id, color_new AS is_new,
    replace(replace(coalesce(color_image_url, ''), '''', ''), '"', '') AS image_url, cloud_prod_id AS product, CAST(CAST(CAST(('0x' || substr(md5(CAST(currency AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(currency AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS currency
  FROM catalog_rows
  QUALIFY row_number() OVER (PARTITION BY right(uid, 36) ORDER BY source_file, row_idx) = 1),
date_dim AS (
  SELECT DISTINCT CAST(CAST(CAST(('0x' || substr(md5(CAST(strftime(d, '%Y%m%d') AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(strftime(d, '%Y%m%d') AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS id, CAST(year(d) AS INTEGER) AS year,
    CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
  FROM (SELECT (CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END) AS d FROM ticket_lines) WHERE d IS NOT NULL),
sales_fact AS (
  SELECT CAST(CAST(CAST(('0x' || substr(md5(CAST(CAST(ticket_id AS VARCHAR) || sale_date AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(CAST(ticket_id AS VARCHAR) || sale_date AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS id, ticket_id, TRY_CAST(round(TRY_CAST(sales AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS sales, quantity,
    CAST(CAST(CAST(('0x' || substr(md5(CAST(currency AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(currency AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS currency, CAST(CAST(CAST(('0x' || substr(md5(CAST(strftime((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(strftime((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS date, replace(replace(coalesce(right(uid, 36), ''), '''', ''), '"', '') AS product
  FROM ticket_lines WHERE (CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id, sale_date ORDER BY source_file, row_idx) = 1),
sales_by_product AS (
  SELECT c.product AS product, CAST(sum(f.sales) AS DECIMAL(28,2)) AS total_sales
  FROM sales_fact f LEFT JOIN color_dim c ON f.product = c.id GROUP BY c.product),
product_totals AS (
  SELECT sp.product, sp.total_sales, p.title, p.subtitle, p.category
  FROM sales_by_product sp LEFT JOIN product_dim p ON sp.product = p.id),
sales_by_category AS (
  SELECT category, CAST(sum(total_sales) AS DECIMAL(28,2)) AS sum_category_sales FROM product_totals GROUP BY category),
sales_by_title_subtitle AS (
  SELECT title, subtitle, CAST(sum(total_sales) AS DECIMAL(28,2)) AS sum_sales FROM product_totals GROUP BY title, subtitle),
rank_in_category AS (
  SELECT category, product, total_sales,
    CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS category_rank
  FROM product_totals)
