SELECT f.id, f.ticket_id, c.product AS parent, p.category, f.sales FROM sales_fact f LEFT JOIN color_dim c ON f.product = c.id LEFT JOIN product_dim p ON c.product = p.id
