-- Typed catalog rows; malformed uid or channel text left out.
SELECT source_file, row_idx, uid, cloud_prod_id, product_id, short_id, color_num, title, subtitle, category, product_type, currency, TRY_CAST(round(TRY_CAST(full_price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS full_price, TRY_CAST(round(TRY_CAST(current_price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS current_price, sale, top_color, (CASE WHEN regexp_full_match(channel, '\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*,?\s*)?\]') THEN list_transform(regexp_extract_all(channel, '(?:''[^'']*''|"[^"]*")'), lambda s: s[2:-2]) END) AS channel, short_description, (CASE WHEN regexp_full_match(regexp_extract(rating, '^\s*(\S+)', 1), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_extract(rating, '^\s*(\S+)', 1) AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END) AS rating, customizable, extended_sizing, in_stock, coming_soon, best_seller, excluded, gift_card, jersey, launch, member_exclusive, nba, nfl, sustainable, label, prebuild_id, prod_url, color_id, color_description, TRY_CAST(round(TRY_CAST(color_full_price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS color_full_price, TRY_CAST(round(TRY_CAST(color_current_price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS color_current_price, color_discount, color_best_seller, color_in_stock, color_member_exclusive, color_new, color_label, color_image_url
FROM catalog_rows WHERE coalesce((length(uid) = 72 AND uid = cloud_prod_id || color_id), false) AND (channel IS NULL OR (CASE WHEN regexp_full_match(channel, '\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*,?\s*)?\]') THEN list_transform(regexp_extract_all(channel, '(?:''[^'']*''|"[^"]*")'), lambda s: s[2:-2]) END) IS NOT NULL)
