WITH seen AS (
  SELECT cloud_prod_id AS id, source_file, try_strptime(regexp_extract(source_file, '(\w{9}_\d{4})\.csv$', 1), '%d%b%Y_%H%M') AS snapshot_at, replace(replace(coalesce(title, ''), '''', ''), '"', '') AS title, replace(replace(coalesce(subtitle, ''), '''', ''), '"', '') AS subtitle,
    replace(replace(coalesce(short_description, ''), '''', ''), '"', '') AS short_description, sale AS discount, (CASE WHEN regexp_full_match(regexp_extract(rating, '^\s*(\S+)', 1), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_extract(rating, '^\s*(\S+)', 1) AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END) AS rating,
    customizable, extended_sizing, gift_card, jersey, nba, nfl, sustainable, replace(replace(coalesce(prod_url, ''), '''', ''), '"', '') AS url,
    CAST(CAST(CAST(('0x' || substr(md5(CAST(label AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(label AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS label, CAST(CAST(CAST(('0x' || substr(md5(CAST(category || product_type AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(category || product_type AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS category
  FROM catalog_rows
  QUALIFY row_number() OVER (PARTITION BY cloud_prod_id, source_file ORDER BY row_idx) = 1),
changed AS (
  SELECT * FROM seen WINDOW versions AS (PARTITION BY id ORDER BY snapshot_at, source_file)
  QUALIFY row_number() OVER versions = 1 OR ROW(title, subtitle, short_description, discount, rating, customizable, extended_sizing, gift_card, jersey, nba, nfl, sustainable, url, label, category) IS DISTINCT FROM lag(ROW(title, subtitle, short_description, discount, rating, customizable, extended_sizing, gift_card, jersey, nba, nfl, sustainable, url, label, category)) OVER versions)
SELECT id, CAST(row_number() OVER versions AS INT) AS version, snapshot_at AS valid_from, lead(snapshot_at) OVER versions AS valid_to,
  title, subtitle, short_description, discount, rating, customizable, extended_sizing, gift_card, jersey, nba, nfl, sustainable, url, label, category
FROM changed WINDOW versions AS (PARTITION BY id ORDER BY snapshot_at, source_file)
