-- Catalog rows the typed reader rejects, with the reason.
SELECT source_file, row_idx, CASE WHEN NOT coalesce((length(uid) = 72 AND uid = cloud_prod_id || color_id), false) THEN 'bad_uid' ELSE 'bad_channel' END AS reason
FROM catalog_rows WHERE NOT (coalesce((length(uid) = 72 AND uid = cloud_prod_id || color_id), false) AND (channel IS NULL OR (CASE WHEN regexp_full_match(channel, '\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*,?\s*)?\]') THEN list_transform(regexp_extract_all(channel, '(?:''[^'']*''|"[^"]*")'), lambda s: s[2:-2]) END) IS NOT NULL))
