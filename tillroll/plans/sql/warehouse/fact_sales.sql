SELECT * FROM sales_fact
