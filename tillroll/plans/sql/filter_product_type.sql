-- Feed items whose productType is FOOTWEAR.
WITH pages AS (SELECT DISTINCT category, page, fetched_at, payload FROM feed_pages),
items AS (
  SELECT category, page, fetched_at, CAST(idx AS INTEGER) AS item_pos,
    json_extract(payload, '$.data.products.products[' || idx || ']') AS item
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(payload, '$.data.products.products'), 0) AS BIGINT))) AS idx
        FROM pages WHERE json_valid(payload)))
SELECT category, page, fetched_at, item_pos, item->>'id' AS product_id, item->>'cloudProductId' AS cloud_prod_id,
  item->>'productType' AS product_type
FROM items WHERE item->>'productType' = 'FOOTWEAR'
