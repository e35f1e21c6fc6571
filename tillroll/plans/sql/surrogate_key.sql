-- Key of every distinct descriptive value.
SELECT value, CAST(CAST(CAST(('0x' || substr(md5(CAST(value AS VARCHAR)), 1, 10)) AS BIGINT) AS HUGEINT) * 1099511627776 + CAST(('0x' || substr(md5(CAST(value AS VARCHAR)), 11, 10)) AS BIGINT) AS DECIMAL(38,0)) AS key FROM (
  SELECT currency AS value FROM catalog_rows UNION SELECT product_type FROM catalog_rows
  UNION SELECT label FROM catalog_rows UNION SELECT category FROM catalog_rows) WHERE value IS NOT NULL
