-- Typed sales rows with the folder date of their file.
SELECT source_file, row_idx, ticket_id, uid, currency, TRY_CAST(round(TRY_CAST(sales AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS sales, quantity,
  (CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END) AS sale_date,
  CAST(try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS file_date
FROM ticket_lines WHERE (CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL
