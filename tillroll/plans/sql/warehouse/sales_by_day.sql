SELECT d.year, d.month, d.day, f.tickets, f.total_sales
FROM (SELECT date, count(*) AS tickets, CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales FROM sales_fact GROUP BY date) f
LEFT JOIN date_dim d ON f.date = d.id
