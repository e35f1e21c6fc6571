-- Crawled footwear rows before deduplication and their distinct uids.
WITH pages AS (SELECT DISTINCT category, page, fetched_at, payload FROM feed_pages),
valid AS (
  SELECT p.category, p.page, p.fetched_at, p.payload, t.position,
    json_type(p.payload, '$.data.products.products') IS NULL
      OR json_type(p.payload, '$.data.products.products') = 'NULL' AS no_list
  FROM pages p JOIN search_terms t ON p.category = t.term
  WHERE json_valid(p.payload)),
ends AS (SELECT category, min(page) AS end_page FROM valid WHERE no_list GROUP BY category),
chosen AS (SELECT v.* FROM valid v LEFT JOIN ends e ON v.category = e.category WHERE e.end_page IS NULL OR v.page < e.end_page),
items AS (
  SELECT category, page, fetched_at, position, CAST(idx AS INTEGER) AS item_pos,
    json_extract(payload, '$.data.products.products[' || idx || ']') AS item
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(payload, '$.data.products.products'), 0) AS BIGINT))) AS idx FROM chosen)),
colourways AS (
  SELECT *, CAST(cidx + 1 AS INTEGER) AS color_num, json_extract(item, '$.colorways[' || cidx || ']') AS cw,
    (item->>'cloudProductId') || (json_extract(item, '$.colorways[' || cidx || ']')->>'cloudProductId') AS uid
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(item, '$.colorways'), 0) AS BIGINT))) AS cidx FROM items))
SELECT count(*) AS rows, count(DISTINCT uid) AS distinct_uids FROM colourways WHERE item->>'productType' = 'FOOTWEAR'
