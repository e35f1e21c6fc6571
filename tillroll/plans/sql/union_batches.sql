-- Every landed sales row.
SELECT * FROM ticket_lines
