-- Runs of missing days between each location's first and last observed day.
WITH d AS (SELECT DISTINCT location_id, date FROM observations WHERE date IS NOT NULL),
n AS (SELECT location_id, date, lead(date) OVER (PARTITION BY location_id ORDER BY date) AS nxt FROM d)
SELECT location_id, CAST(date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
  CAST(nxt - date - 1 AS INTEGER) AS days
FROM n WHERE nxt - date > 1
