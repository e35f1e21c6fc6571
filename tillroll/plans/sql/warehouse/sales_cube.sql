,
sold AS (
  SELECT f.currency, d.year, d.month, p.category, c.product, f.quantity, f.sales
  FROM sales_fact f LEFT JOIN date_dim d ON f.date = d.id LEFT JOIN color_dim c ON f.product = c.id LEFT JOIN product_dim p ON c.product = p.id),
sold_in_channels AS (SELECT s.*, b.channel FROM sold s LEFT JOIN product_channel_dim b ON s.product = b.product)
SELECT currency, grouping(month) = 0 AS by_month, grouping(category) = 0 AS by_category, false AS by_channel, year, month, category, NULL AS channel,
  count(*) AS tickets, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales
FROM sold GROUP BY GROUPING SETS ((currency), (currency, year, month), (currency, category), (currency, year, month, category))
UNION ALL
SELECT currency, grouping(month) = 0, grouping(category) = 0, true, year, month, category, channel, count(*), CAST(sum(quantity) AS BIGINT), CAST(sum(sales) AS DECIMAL(28,2))
FROM sold_in_channels GROUP BY GROUPING SETS ((currency, channel), (currency, year, month, channel), (currency, category, channel), (currency, year, month, category, channel))
