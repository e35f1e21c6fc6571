WITH snapshots AS (
  SELECT source_file, row_idx, uid, color_current_price FROM catalog_rows
  UNION ALL SELECT source_file, row_idx, uid, color_current_price FROM catalog_recrawls),
prices AS (
  SELECT right(uid, 36) AS color_id, source_file, try_strptime(regexp_extract(source_file, '(\w{9}_\d{4})\.csv$', 1), '%d%b%Y_%H%M') AS snapshot_at,
    CAST(round(CAST(color_current_price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS current_price
  FROM snapshots QUALIFY row_number() OVER (PARTITION BY right(uid, 36), source_file ORDER BY row_idx) = 1),
kept AS (
  SELECT right(uid, 36) AS color_id, CAST(round(CAST(color_current_price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS warehouse_price
  FROM catalog_rows QUALIFY row_number() OVER (PARTITION BY right(uid, 36) ORDER BY source_file, row_idx) = 1)
SELECT color_id, source_file, snapshot_at, current_price,
  lag(current_price) OVER (PARTITION BY color_id ORDER BY snapshot_at, source_file) AS previous_price,
  warehouse_price, current_price IS DISTINCT FROM warehouse_price AS differs
FROM prices LEFT JOIN kept USING (color_id)
