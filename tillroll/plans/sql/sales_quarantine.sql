-- Sales rows whose sale_date is not a valid date.
SELECT source_file, row_idx FROM ticket_lines WHERE (CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END) IS NULL
