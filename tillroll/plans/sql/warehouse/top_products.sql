SELECT product, title, total_sales FROM product_totals ORDER BY total_sales DESC NULLS LAST, product ASC NULLS LAST LIMIT 5
