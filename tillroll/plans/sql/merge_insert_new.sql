-- First row per colour id of the later files, for ids absent from the first file.
WITH r AS (SELECT right(uid, 36) AS color_id, source_file, row_idx FROM catalog_rows),
f AS (SELECT min(source_file) AS first_file FROM catalog_rows)
SELECT color_id, source_file, row_idx FROM r
WHERE source_file <> (SELECT first_file FROM f)
  AND color_id NOT IN (SELECT color_id FROM r WHERE source_file = (SELECT first_file FROM f))
QUALIFY row_number() OVER (PARTITION BY color_id ORDER BY source_file, row_idx) = 1
