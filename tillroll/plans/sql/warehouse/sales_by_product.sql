SELECT * FROM sales_by_product
