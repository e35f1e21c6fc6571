-- Day and number parts of every distinct ticket id.
SELECT ticket_id, sale_date, ticket_day, ticket_number, ticket_day = (CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END) AS matches_sale_date FROM (
  SELECT ticket_id, sale_date,
    CASE WHEN regexp_full_match(substr(CAST(ticket_id AS VARCHAR), 1, 8), '[0-9]{8}')
      THEN CAST(try_strptime(substr(CAST(ticket_id AS VARCHAR), 1, 8), '%Y%m%d') AS DATE) END AS ticket_day,
    CASE WHEN length(CAST(ticket_id AS VARCHAR)) > 8 THEN TRY_CAST(substr(CAST(ticket_id AS VARCHAR), 9) AS BIGINT) END AS ticket_number
  FROM (SELECT DISTINCT ticket_id, sale_date FROM ticket_lines))
