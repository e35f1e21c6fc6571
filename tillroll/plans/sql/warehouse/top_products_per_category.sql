SELECT r.category AS category_id, c.name AS category_name, p.id AS product_id, p.title AS product_name,
  r.total_sales, r.category_rank
FROM rank_in_category r LEFT JOIN category_dim c ON r.category = c.id LEFT JOIN product_dim p ON r.product = p.id
WHERE r.category_rank <= 3
ORDER BY category_id ASC NULLS LAST, category_rank
