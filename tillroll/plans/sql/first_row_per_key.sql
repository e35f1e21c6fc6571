-- First landed row per (ticket_id, sale_date) and the rows holding the key.
SELECT ticket_id, sale_date, source_file, row_idx, count(*) OVER (PARTITION BY ticket_id, sale_date) AS rows
FROM ticket_lines
QUALIFY row_number() OVER (PARTITION BY ticket_id, sale_date ORDER BY source_file, row_idx) = 1
