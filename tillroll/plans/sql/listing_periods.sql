WITH listed AS (
  SELECT DISTINCT split_part(source_file, '/', 2) AS shop, uid, source_file, try_strptime(regexp_extract(source_file, '(\w{9}_\d{4})\.csv$', 1), '%d%b%Y_%H%M') AS snapshot_at
  FROM (SELECT source_file, uid FROM catalog_rows UNION ALL SELECT source_file, uid FROM catalog_recrawls)),
files AS (
  SELECT shop, source_file, snapshot_at, row_number() OVER shops AS place, lead(snapshot_at) OVER shops AS next_at
  FROM (SELECT DISTINCT shop, source_file, snapshot_at FROM listed) WINDOW shops AS (PARTITION BY shop ORDER BY snapshot_at, source_file)),
marked AS (
  SELECT l.shop, uid, f.snapshot_at, place, next_at, place - 1 IS DISTINCT FROM lag(place) OVER (PARTITION BY l.shop, uid ORDER BY place) AS starts
  FROM listed l JOIN files f USING (shop, source_file)),
numbered AS (SELECT *, CAST(sum(CAST(starts AS INT)) OVER (PARTITION BY shop, uid ORDER BY place) AS INT) AS period_no FROM marked)
SELECT shop, uid, period_no, arg_min(snapshot_at, place) AS listed_from, arg_max(snapshot_at, place) AS last_seen, count(*) AS snapshots, max_by(struct_pack(n := next_at), place).n AS missing_from
FROM numbered GROUP BY shop, uid, period_no
