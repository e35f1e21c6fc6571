SELECT * FROM sales_by_category
