-- Current prices of the first catalog row per uid, per currency.
SELECT currency, count(*) AS rows, CAST(sum(TRY_CAST(round(TRY_CAST(current_price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_current_price
FROM (SELECT * FROM catalog_rows QUALIFY row_number() OVER (PARTITION BY uid ORDER BY source_file, row_idx) = 1)
GROUP BY currency
