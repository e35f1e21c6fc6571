-- Cleaned text columns of every catalog row.
SELECT source_file, row_idx, replace(replace(coalesce(title, ''), '''', ''), '"', '') AS title, replace(replace(coalesce(subtitle, ''), '''', ''), '"', '') AS subtitle, replace(replace(coalesce(short_description, ''), '''', ''), '"', '') AS short_description, replace(replace(coalesce(label, ''), '''', ''), '"', '') AS label, replace(replace(coalesce(prebuild_id, ''), '''', ''), '"', '') AS prebuild_id, replace(replace(coalesce(prod_url, ''), '''', ''), '"', '') AS prod_url, replace(replace(coalesce(color_description, ''), '''', ''), '"', '') AS color_description, replace(replace(coalesce(color_image_url, ''), '''', ''), '"', '') AS color_image_url FROM catalog_rows
