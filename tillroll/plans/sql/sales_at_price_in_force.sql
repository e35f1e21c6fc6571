WITH tickets AS (
  SELECT uid, CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS day, quantity, CAST(round(CAST(sales AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS sales
  FROM ticket_lines WHERE regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id, sale_date ORDER BY source_file, row_idx) = 1),
prices AS (
  SELECT uid, source_file, try_strptime(regexp_extract(source_file, '(\w{9}_\d{4})\.csv$', 1), '%d%b%Y_%H%M') AS snapshot_at,
    CAST(round(CAST(current_price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS unit_price
  FROM catalog_rows QUALIFY row_number() OVER (PARTITION BY uid, source_file ORDER BY row_idx) = 1),
days AS (SELECT DISTINCT uid, day FROM tickets),
in_force AS (
  SELECT d.uid, d.day, p.source_file AS price_file, p.unit_price
  FROM days d LEFT JOIN prices p ON d.uid = p.uid AND CAST(p.snapshot_at AS DATE) <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.uid, d.day ORDER BY p.snapshot_at DESC NULLS LAST, p.source_file DESC) = 1),
totals AS (
  SELECT t.uid, f.price_file, f.unit_price, count(*) AS tickets,
    CAST(coalesce(sum(quantity) FILTER (sales IS NOT NULL), 0) AS BIGINT) AS quantity,
    CAST(coalesce(sum(sales) FILTER (quantity IS NOT NULL), 0) AS DECIMAL(28,2)) AS billed
  FROM tickets t JOIN in_force f ON t.uid IS NOT DISTINCT FROM f.uid AND t.day = f.day GROUP BY ALL)
SELECT *, CAST(unit_price * quantity AS DECIMAL(28,2)) AS expected, CAST(billed - unit_price * quantity AS DECIMAL(28,2)) AS difference FROM totals
