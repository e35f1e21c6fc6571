SELECT f.v AS fact_total, p.v AS product_total, c.v AS category_total, t.v AS title_total,
  (f.v IS NOT DISTINCT FROM p.v) AND (f.v IS NOT DISTINCT FROM c.v) AND (f.v IS NOT DISTINCT FROM t.v) AS balanced
FROM (SELECT CAST(sum(sales) AS DECIMAL(28,2)) v FROM sales_fact) f,
     (SELECT CAST(sum(total_sales) AS DECIMAL(28,2)) v FROM sales_by_product) p,
     (SELECT CAST(sum(sum_category_sales) AS DECIMAL(28,2)) v FROM sales_by_category) c,
     (SELECT CAST(sum(sum_sales) AS DECIMAL(28,2)) v FROM sales_by_title_subtitle) t
