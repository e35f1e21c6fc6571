WITH lines AS (
  SELECT ticket_id, CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS sale_date, uid, currency, quantity,
    CAST(round(CAST(sales AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS sales, source_file, row_idx
  FROM ticket_lines WHERE regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL),
kept AS (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY ticket_id, sale_date ORDER BY source_file, row_idx) = 1)
SELECT l.ticket_id, l.sale_date, l.uid, l.currency, l.quantity, l.sales,
  min(struct_pack(f := l.source_file, r := l.row_idx)).f AS source_file, min(struct_pack(f := l.source_file, r := l.row_idx)).r AS row_idx,
  count(*) AS landings, k.source_file AS kept_source_file, k.row_idx AS kept_row_idx, k.sales AS kept_sales
FROM lines l JOIN kept k ON l.ticket_id = k.ticket_id AND l.sale_date = k.sale_date
WHERE (l.uid, l.currency, l.quantity, l.sales) IS DISTINCT FROM (k.uid, k.currency, k.quantity, k.sales)
GROUP BY l.ticket_id, l.sale_date, l.uid, l.currency, l.quantity, l.sales, k.source_file, k.row_idx, k.sales
