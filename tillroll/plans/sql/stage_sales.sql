-- Derived keys and date parts of every sales row with a valid date.
SELECT source_file, row_idx, right(uid, 36) AS product_color_id, CAST(CAST(CAST(('0x' || substr(md5(CAST(CAST(ticket_id AS VARCHAR) || sale_date AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(CAST(ticket_id AS VARCHAR) || sale_date AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS sales_id,
  CAST(CAST(CAST(('0x' || substr(md5(CAST(strftime((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(strftime((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS date_id, CAST(year((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END)) AS INTEGER) AS year,
  CAST(month((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END)) AS INTEGER) AS month, CAST(day((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END)) AS INTEGER) AS day,
  CAST(CAST(CAST(('0x' || substr(md5(CAST(currency AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(currency AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS currency_id
FROM ticket_lines WHERE (CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL
