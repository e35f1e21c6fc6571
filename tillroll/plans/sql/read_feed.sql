-- Items of every readable feed page (identical landings once).
WITH pages AS (SELECT DISTINCT category, page, fetched_at, payload FROM feed_pages),
items AS (
  SELECT category, page, fetched_at, idx AS item_pos,
    json_extract(payload, '$.data.products.products[' || idx || ']') AS item
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(payload, '$.data.products.products'), 0) AS BIGINT))) AS idx
        FROM pages WHERE json_valid(payload)))
SELECT category, page, fetched_at, CAST(item_pos AS INTEGER) AS item_pos, item->>'id' AS product_id,
  item->>'cloudProductId' AS cloud_prod_id, item->>'productType' AS product_type, item->>'title' AS title,
  item->>'subtitle' AS subtitle, item->'price'->>'currency' AS currency,
  TRY_CAST(round(TRY_CAST(CAST(item->'price'->>'fullPrice' AS DOUBLE) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS full_price,
  TRY_CAST(round(TRY_CAST(CAST(item->'price'->>'currentPrice' AS DOUBLE) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS current_price,
  CAST(item->'price'->>'discounted' AS BOOLEAN) AS discounted,
  CAST(item->'salesChannel' AS VARCHAR[]) AS sales_channel,
  CAST(coalesce(json_array_length(item, '$.colorways'), 0) AS INTEGER) AS n_colorways
FROM items
