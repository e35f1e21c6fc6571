-- Every landed file with its size, index range, load rank and date.
WITH files AS (
  SELECT 'catalog' AS dataset, source_file, count(*) AS rows, min(row_idx) AS min_row_idx, max(row_idx) AS max_row_idx,
    CAST(try_strptime(regexp_extract(source_file, '(\d{2}[A-Za-z]{3}\d{4})_\d{4}\.csv$', 1), '%d%b%Y') AS DATE) AS file_date
  FROM catalog_rows GROUP BY source_file
  UNION ALL
  SELECT 'sales', source_file, count(*), min(row_idx), max(row_idx),
    CAST(try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE)
  FROM ticket_lines GROUP BY source_file)
SELECT dataset, source_file, rows, min_row_idx, max_row_idx,
  CAST(rank() OVER (PARTITION BY dataset ORDER BY source_file) AS INTEGER) AS load_rank, file_date
FROM files
