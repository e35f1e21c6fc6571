-- Every distinct item URL with the country-language token expanded.
WITH pages AS (SELECT DISTINCT category, page, fetched_at, payload FROM feed_pages),
items AS (
  SELECT category, page, fetched_at, CAST(idx AS INTEGER) AS item_pos,
    json_extract(payload, '$.data.products.products[' || idx || ']') AS item
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(payload, '$.data.products.products'), 0) AS BIGINT))) AS idx
        FROM pages WHERE json_valid(payload)))
SELECT url, replace(url, '{countryLang}', 'https://www.example.com/us') AS prod_url
FROM (SELECT DISTINCT item->>'url' AS url FROM items) WHERE url IS NOT NULL
