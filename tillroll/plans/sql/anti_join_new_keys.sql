-- Rows of later snapshots whose (cloud_prod_id, color_id) is absent from the earliest snapshots.
WITH r AS (SELECT source_file, row_idx, cloud_prod_id, color_id,
    strptime(regexp_extract(source_file, '(\d{2}[A-Z]{3}\d{4}_\d{4})\.csv$', 1), '%d%b%Y_%H%M') AS t FROM catalog_rows),
e AS (SELECT min(t) AS t FROM r),
target AS (SELECT * FROM r WHERE t = (SELECT t FROM e)),
incoming AS (SELECT * FROM r WHERE t IS DISTINCT FROM (SELECT t FROM e))
SELECT source_file, row_idx, cloud_prod_id, color_id FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM target g WHERE g.cloud_prod_id = i.cloud_prod_id AND g.color_id = i.color_id)
