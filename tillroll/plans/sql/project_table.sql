-- Catalog rows projected onto the product table's columns.
SELECT source_file, row_idx, cloud_prod_id AS id, title, subtitle, short_description, sale AS discount,
  (CASE WHEN regexp_full_match(regexp_extract(rating, '^\s*(\S+)', 1), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_extract(rating, '^\s*(\S+)', 1) AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END) AS rating, customizable, extended_sizing, gift_card, jersey, nba, nfl, sustainable,
  prod_url AS url, CAST(CAST(CAST(('0x' || substr(md5(CAST(label AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(label AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS label, CAST(CAST(CAST(('0x' || substr(md5(CAST(category || product_type AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(category || product_type AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS category
FROM catalog_rows
