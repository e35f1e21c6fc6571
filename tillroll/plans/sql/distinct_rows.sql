-- Whole-row distinct with the number of copies.
SELECT *, count(*) AS copies FROM ticket_lines GROUP BY ALL
