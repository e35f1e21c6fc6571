,
monthly AS (
  SELECT d.year, d.month, c.product, p.category, sum(f.sales) AS total
  FROM sales_fact f LEFT JOIN date_dim d ON f.date = d.id LEFT JOIN color_dim c ON f.product = c.id LEFT JOIN product_dim p ON c.product = p.id GROUP BY ALL),
monthly_category AS (SELECT year, month, category, sum(total) AS total FROM monthly GROUP BY ALL),
places AS (
  SELECT year, month, unnest(['top_products', 'top_titles']) AS report, row_number() OVER (PARTITION BY year, month ORDER BY total DESC NULLS LAST, product NULLS LAST) AS position, product, category, total FROM monthly
  UNION ALL SELECT year, month, 'top_products_per_category', rank() OVER (PARTITION BY year, month, category ORDER BY total DESC NULLS LAST), product, category, total FROM monthly
  UNION ALL SELECT year, month, 'top_categories', row_number() OVER (PARTITION BY year, month ORDER BY total DESC NULLS LAST, category NULLS LAST), NULL, category, total FROM monthly_category
  UNION ALL SELECT year, month, 'bottom_categories', row_number() OVER (PARTITION BY year, month ORDER BY total NULLS LAST, category NULLS LAST), NULL, category, total FROM monthly_category)
SELECT year, month, report, CAST(position AS INT) AS position, r.product, p.title, p.subtitle, r.category, c.name AS category_name, CAST(total AS DECIMAL(28,2)) AS total_sales
FROM places r LEFT JOIN product_dim p ON r.product = p.id LEFT JOIN category_dim c ON r.category = c.id
WHERE position <= CASE WHEN report = 'top_products_per_category' THEN 3 ELSE 5 END
