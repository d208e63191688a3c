-- Latest observed day and lag per location, for the latest run date.
WITH run_date AS (SELECT max(as_of) AS as_of FROM fetch_runs),
seen AS (SELECT location_id, max(date) AS last_date, count(*) AS rows FROM observations GROUP BY location_id)
SELECT l.location_id, l.active, s.last_date, coalesce(s.rows, 0) AS rows,
  CAST((a.as_of - 1) - s.last_date AS INTEGER) AS lag_days
FROM locations l LEFT JOIN seen s USING (location_id) CROSS JOIN run_date a
