-- Members of every distinct channel list literal.
SELECT channel, (CASE WHEN regexp_full_match(channel, '\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*,?\s*)?\]') THEN list_transform(regexp_extract_all(channel, '(?:''[^'']*''|"[^"]*")'), lambda s: s[2:-2]) END) AS members FROM (SELECT DISTINCT channel FROM catalog_rows)
