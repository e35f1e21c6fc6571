-- Rows written per processed dataset and source file.
WITH members AS (SELECT source_file, cloud_prod_id, unnest((CASE WHEN regexp_full_match(channel, '\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*,?\s*)?\]') THEN list_transform(regexp_extract_all(channel, '(?:''[^'']*''|"[^"]*")'), lambda s: s[2:-2]) END)) AS member FROM catalog_rows)
SELECT 'products_staged' AS dataset, source_file, count(*) AS row_count FROM catalog_rows GROUP BY source_file
UNION ALL SELECT 'sales_staged', source_file, count(*) FROM ticket_lines GROUP BY source_file
UNION ALL SELECT 'channel', source_file, count(*) FROM (SELECT DISTINCT source_file, CAST(CAST(CAST(('0x' || substr(md5(CAST(member AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(member AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)), member FROM members) GROUP BY source_file
UNION ALL SELECT 'product_channel', source_file, count(*) FROM (SELECT DISTINCT source_file, CAST(CAST(CAST(('0x' || substr(md5(CAST(member AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(member AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)), cloud_prod_id FROM members) GROUP BY source_file
