SELECT * FROM sales_by_title_subtitle
