SELECT f.id, f.ticket_id, f.product AS color_id, c.product AS parent, f.sales FROM sales_fact f LEFT JOIN color_dim c ON f.product = c.id
