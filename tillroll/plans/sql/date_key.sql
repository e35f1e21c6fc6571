-- Date key of every distinct sale date.
SELECT sale_date, CAST(CAST(CAST(('0x' || substr(md5(CAST(strftime((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(strftime((CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS date_key FROM (SELECT DISTINCT sale_date FROM ticket_lines)
