-- Every distinct rating text as a decimal.
SELECT rating, (CASE WHEN regexp_full_match(regexp_extract(rating, '^\s*(\S+)', 1), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_extract(rating, '^\s*(\S+)', 1) AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END) AS value FROM (SELECT DISTINCT rating FROM catalog_rows WHERE rating IS NOT NULL)
