-- One catalog row per (item, colourway).
WITH pages AS (SELECT DISTINCT category, page, fetched_at, payload FROM feed_pages),
items AS (
  SELECT category, page, fetched_at, CAST(idx AS INTEGER) AS item_pos,
    json_extract(payload, '$.data.products.products[' || idx || ']') AS item
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(payload, '$.data.products.products'), 0) AS BIGINT))) AS idx
        FROM pages WHERE json_valid(payload))),
colourways AS (
  SELECT *, CAST(cidx + 1 AS INTEGER) AS color_num, json_extract(item, '$.colorways[' || cidx || ']') AS cw
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(item, '$.colorways'), 0) AS BIGINT))) AS cidx FROM items))
SELECT category, page, fetched_at, item_pos, color_num,
  (item->>'cloudProductId') || (cw->>'cloudProductId') AS uid, item->>'cloudProductId' AS cloud_prod_id,
  item->>'id' AS product_id, right(item->>'id', 12) AS short_id, item->>'title' AS title, item->>'subtitle' AS subtitle,
  item->>'productType' AS product_type, item->'price'->>'currency' AS currency,
  TRY_CAST(round(TRY_CAST(CAST(item->'price'->>'fullPrice' AS DOUBLE) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS full_price,
  TRY_CAST(round(TRY_CAST(CAST(item->'price'->>'currentPrice' AS DOUBLE) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS current_price,
  CAST(item->'price'->>'discounted' AS BOOLEAN) AS sale, CAST(item->'salesChannel' AS VARCHAR[]) AS channel,
  cw->>'cloudProductId' AS color_id, cw->>'colorDescription' AS color_description,
  TRY_CAST(round(TRY_CAST(CAST(cw->'price'->>'fullPrice' AS DOUBLE) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS color_full_price,
  TRY_CAST(round(TRY_CAST(CAST(cw->'price'->>'currentPrice' AS DOUBLE) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS color_current_price,
  CAST(cw->'price'->>'discounted' AS BOOLEAN) AS color_discount, cw->>'label' AS color_label,
  cw->'images'->>'portraitURL' AS color_image_url,
  replace(item->>'url', '{countryLang}', 'https://www.example.com/us') AS prod_url
FROM colourways
