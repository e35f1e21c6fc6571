-- Derived keys and flags of every catalog row.
SELECT source_file, row_idx, right(uid, 36) AS color_full_uid, CAST(CAST(CAST(('0x' || substr(md5(CAST(currency AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(currency AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS currency_id,
  CAST(CAST(CAST(('0x' || substr(md5(CAST(product_type AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(product_type AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS product_type_id, CAST(CAST(CAST(('0x' || substr(md5(CAST(label AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(label AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS label_id, CAST(CAST(CAST(('0x' || substr(md5(CAST(product_type AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(product_type AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS type_id,
  CAST(CAST(CAST(('0x' || substr(md5(CAST(category || product_type AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(category || product_type AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS category_id, cloud_prod_id = right(uid, 36) AS is_main
FROM catalog_rows
