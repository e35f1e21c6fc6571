SELECT t.product, t.total_sales, t.title, t.subtitle, t.category, c.name AS category_name FROM product_totals t LEFT JOIN category_dim c ON t.category = c.id
