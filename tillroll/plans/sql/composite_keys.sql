-- Keys of values joined without separator.
SELECT kind, a, b, CAST(CAST(CAST(('0x' || substr(md5(CAST(a || b AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(a || b AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS key FROM (
  SELECT DISTINCT 'category_type' AS kind, category AS a, product_type AS b FROM catalog_rows
  UNION ALL
  SELECT DISTINCT 'ticket_date' AS kind, CAST(ticket_id AS VARCHAR) AS a, sale_date AS b FROM ticket_lines)
