-- Price and image fields of every colourway.
WITH pages AS (SELECT DISTINCT category, page, fetched_at, payload FROM feed_pages),
items AS (
  SELECT category, page, fetched_at, CAST(idx AS INTEGER) AS item_pos,
    json_extract(payload, '$.data.products.products[' || idx || ']') AS item
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(payload, '$.data.products.products'), 0) AS BIGINT))) AS idx
        FROM pages WHERE json_valid(payload))),
colourways AS (
  SELECT *, CAST(cidx + 1 AS INTEGER) AS color_num, json_extract(item, '$.colorways[' || cidx || ']') AS cw
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(item, '$.colorways'), 0) AS BIGINT))) AS cidx FROM items))
SELECT category, page, fetched_at, item_pos, color_num, cw->'price'->>'currency' AS currency,
  TRY_CAST(round(TRY_CAST(CAST(cw->'price'->>'fullPrice' AS DOUBLE) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS full_price,
  TRY_CAST(round(TRY_CAST(CAST(cw->'price'->>'currentPrice' AS DOUBLE) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS current_price,
  CAST(cw->'price'->>'discounted' AS BOOLEAN) AS discounted, cw->'images'->>'portraitURL' AS portrait_url
FROM colourways
