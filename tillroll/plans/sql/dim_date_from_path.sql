-- Date rows from the last three '_' parts of each sales file name.
SELECT DISTINCT CAST(CAST(CAST(('0x' || substr(md5(CAST(y || m || d AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(y || m || d AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS id, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(d AS INTEGER) AS day
FROM (
  SELECT p[-3] AS y, p[-2] AS m, p[-1] AS d, len(p) AS n FROM (
    SELECT string_split(regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\.csv$', ''), '_') AS p
    FROM (SELECT DISTINCT source_file FROM ticket_lines)))
WHERE n >= 3 AND regexp_full_match(y, '[0-9]+') AND regexp_full_match(m, '[0-9]+') AND regexp_full_match(d, '[0-9]+')
  AND try_strptime(y || '-' || m || '-' || d, '%Y-%m-%d') IS NOT NULL
