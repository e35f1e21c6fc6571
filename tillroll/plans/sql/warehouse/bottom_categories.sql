SELECT * FROM sales_by_category ORDER BY sum_category_sales ASC NULLS LAST, category ASC NULLS LAST LIMIT 5
