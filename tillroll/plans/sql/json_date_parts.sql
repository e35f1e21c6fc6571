-- Readable tap records with the date split into parts.
WITH v AS (SELECT source_file, line_no, raw, CASE WHEN json_valid(raw) THEN raw END AS j FROM tap_events),
t AS (
  SELECT source_file, line_no, raw,
    coalesce(json_type(j) = 'OBJECT', false) AS is_object,
    CASE WHEN json_type(j, '$.date') = 'VARCHAR' AND regexp_full_match(j->>'date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN CAST(try_strptime(j->>'date', '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'user_id' AS BIGINT) END AS user_id,
    CASE WHEN json_type(j, '$.x_coordinate') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j->>'x_coordinate' AS DOUBLE) END AS x,
    CASE WHEN json_type(j, '$.y_coordinate') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j->>'y_coordinate' AS DOUBLE) END AS y
  FROM v)
SELECT source_file, line_no, user_id, x AS x_coordinate, y AS y_coordinate,
  CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM t WHERE is_object AND d IS NOT NULL AND user_id IS NOT NULL
