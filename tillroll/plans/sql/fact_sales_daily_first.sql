-- The day's first ticket per colourway uid.
SELECT CAST(CAST(CAST(('0x' || substr(md5(CAST(uid || sale_date AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(uid || sale_date AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS id, TRY_CAST(round(TRY_CAST(sales AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS sales, CAST(CAST(CAST(('0x' || substr(md5(CAST(strftime((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(strftime((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS date, replace(replace(coalesce(right(uid, 36), ''), '''', ''), '"', '') AS product
FROM ticket_lines WHERE uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid || sale_date ORDER BY source_file, row_idx) = 1
