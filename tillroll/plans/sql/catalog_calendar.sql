-- Every distinct uid paired with every day of the default range.
SELECT uid, CAST(day AS DATE) AS day FROM (SELECT DISTINCT uid FROM catalog_rows),
  generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY) AS g(day)
