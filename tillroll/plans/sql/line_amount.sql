-- Sale lines recomputed from the first catalog price of their uid.
SELECT t.source_file, t.row_idx, t.uid, t.quantity,
  TRY_CAST(round(TRY_CAST(c.current_price AS DECIMAL(38,10)) * t.quantity, 2) AS DECIMAL(18,2)) AS line_amount,
  TRY_CAST(round(TRY_CAST(t.sales AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS landed,
  TRY_CAST(round(TRY_CAST(c.current_price AS DECIMAL(38,10)) * t.quantity, 2) AS DECIMAL(18,2)) = TRY_CAST(round(TRY_CAST(t.sales AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS matches
FROM ticket_lines t JOIN (
  SELECT uid, current_price FROM catalog_rows QUALIFY row_number() OVER (PARTITION BY uid ORDER BY source_file, row_idx) = 1
) c ON t.uid = c.uid
