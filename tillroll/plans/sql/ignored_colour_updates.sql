-- Later rows whose colourway values differ from the kept first row.
WITH r AS (SELECT source_file, row_idx, right(uid, 36) AS color_id, cloud_prod_id, color_description,
                  color_full_price, color_current_price FROM catalog_rows),
k AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY color_id ORDER BY source_file, row_idx) = 1)
SELECT * FROM (
  SELECT r.color_id, r.source_file, r.row_idx, k.source_file AS kept_source_file, k.row_idx AS kept_row_idx,
    list_filter([
      CASE WHEN r.cloud_prod_id IS DISTINCT FROM k.cloud_prod_id THEN 'cloud_prod_id' END,
      CASE WHEN r.color_description IS DISTINCT FROM k.color_description THEN 'color_description' END,
      CASE WHEN r.color_full_price IS DISTINCT FROM k.color_full_price THEN 'color_full_price' END,
      CASE WHEN r.color_current_price IS DISTINCT FROM k.color_current_price THEN 'color_current_price' END], lambda x: x IS NOT NULL) AS changed
  FROM r JOIN k ON r.color_id = k.color_id
  WHERE (r.source_file, r.row_idx) <> (k.source_file, k.row_idx))
WHERE len(changed) > 0
