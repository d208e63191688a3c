-- One archive request per active, located place for the latest run date.
WITH run_date AS (SELECT max(as_of) AS as_of FROM fetch_runs)
SELECT l.location_id, l.start_date, CAST(r.as_of - 1 AS DATE) AS end_date, l.timezone,
  'https://archive.meteo-provider.test/v1/archive?latitude=' || CAST(l.latitude AS VARCHAR)
  || '&longitude=' || CAST(l.longitude AS VARCHAR) || '&start_date=' || strftime(l.start_date, '%Y-%m-%d')
  || '&end_date=' || strftime(CAST(r.as_of - 1 AS DATE), '%Y-%m-%d')
  || '&daily=temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum,wind_speed_10m_max,sunshine_duration'
  || '&timezone=' || l.timezone AS url
FROM locations l CROSS JOIN run_date r
WHERE l.active AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND l.start_date <= r.as_of - 1
