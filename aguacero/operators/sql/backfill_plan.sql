-- One request per run of days without a landed measure, day by day from each place's start to 2025-12-31.
WITH days AS (
  SELECT location_id, latitude, longitude, timezone, CAST(unnest(generate_series(start_date, DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM locations WHERE active AND latitude IS NOT NULL AND longitude IS NOT NULL
),
holes AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INTEGER) AS run FROM days d
  WHERE NOT EXISTS (
    SELECT 1 FROM observations o WHERE o.location_id = d.location_id AND o.date = d.date AND (
      coalesce(NOT isnan(o.temperature_2m_max), false)
      OR coalesce(NOT isnan(o.temperature_2m_min), false)
      OR coalesce(NOT isnan(o.temperature_2m_mean), false)
      OR coalesce(NOT isnan(o.precipitation_sum), false)
      OR coalesce(NOT isnan(o.wind_speed_10m_max), false)
      OR coalesce(NOT isnan(o.sunshine_duration), false)))
),
runs AS (
  SELECT location_id, latitude, longitude, timezone, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days
  FROM holes GROUP BY location_id, latitude, longitude, timezone, run
)
SELECT location_id, start_date, end_date, days,
  'https://archive.meteo-provider.test/v1/archive?latitude=' || CAST(latitude AS VARCHAR) || '&longitude=' || CAST(longitude AS VARCHAR)
  || '&start_date=' || strftime(start_date, '%Y-%m-%d') || '&end_date=' || strftime(end_date, '%Y-%m-%d')
  || '&daily=temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum,wind_speed_10m_max,sunshine_duration'
  || '&timezone=' || timezone AS url
FROM runs
