-- Catalog rows per snapshot file and category.
SELECT source_file, category, count(*) AS rows FROM catalog_rows GROUP BY source_file, category
