-- Identifier parts and consistency checks of every catalog row.
SELECT source_file, row_idx, left(uid, 36) AS parent_part, right(uid, 36) AS color_part,
  uid = cloud_prod_id || color_id AS uid_consistent, short_id = right(product_id, 12) AS short_id_consistent
FROM catalog_rows
