-- Main-colour flag of every catalog row.
SELECT source_file, row_idx, uid, right(uid, 36) AS color_id, cloud_prod_id = right(uid, 36) AS is_main FROM catalog_rows
