-- Catalog rows per snapshot label.
SELECT regexp_extract(source_file, '(\d{2}[A-Za-z]{3}\d{4}_\d{4})\.csv$', 1) AS snapshot, count(*) AS rows
FROM catalog_rows GROUP BY 1
