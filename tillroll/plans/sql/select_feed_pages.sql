-- Pages of configured categories before each category's first page without a product list.
WITH pages AS (SELECT DISTINCT category, page, fetched_at, payload FROM feed_pages),
valid AS (
  SELECT p.category, p.page, p.fetched_at, t.position,
    json_type(p.payload, '$.data.products.products') IS NULL
      OR json_type(p.payload, '$.data.products.products') = 'NULL' AS no_list
  FROM pages p JOIN search_terms t ON p.category = t.term
  WHERE json_valid(p.payload)),
ends AS (SELECT category, min(page) AS end_page FROM valid WHERE no_list GROUP BY category)
SELECT v.category, v.page, v.fetched_at, v.position
FROM valid v LEFT JOIN ends e ON v.category = e.category
WHERE e.end_page IS NULL OR v.page < e.end_page
