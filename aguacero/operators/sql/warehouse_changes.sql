-- Inserts and updates that the last run brings to the latest values per location and day.
WITH obs AS (
  SELECT location_id, run_id, date, loaded_at,
    CASE WHEN NOT isnan(temperature_2m_max) THEN temperature_2m_max END AS temperature_2m_max,
    CASE WHEN NOT isnan(temperature_2m_min) THEN temperature_2m_min END AS temperature_2m_min,
    CASE WHEN NOT isnan(temperature_2m_mean) THEN temperature_2m_mean END AS temperature_2m_mean,
    CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END AS precipitation_sum,
    CASE WHEN NOT isnan(wind_speed_10m_max) THEN wind_speed_10m_max END AS wind_speed_10m_max,
    CASE WHEN NOT isnan(sunshine_duration) THEN sunshine_duration END AS sunshine_duration
  FROM observations WHERE date IS NOT NULL
),
after AS (
  SELECT * FROM obs
  QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY loaded_at DESC, run_id DESC, temperature_2m_max DESC NULLS LAST, temperature_2m_min DESC NULLS LAST, temperature_2m_mean DESC NULLS LAST, precipitation_sum DESC NULLS LAST, wind_speed_10m_max DESC NULLS LAST, sunshine_duration DESC NULLS LAST) = 1
),
before AS (
  SELECT * FROM obs WHERE run_id <> (SELECT max(run_id) FROM observations)
  QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY loaded_at DESC, run_id DESC, temperature_2m_max DESC NULLS LAST, temperature_2m_min DESC NULLS LAST, temperature_2m_mean DESC NULLS LAST, precipitation_sum DESC NULLS LAST, wind_speed_10m_max DESC NULLS LAST, sunshine_duration DESC NULLS LAST) = 1
)
SELECT a.location_id, a.date, CASE WHEN b.location_id IS NULL THEN 'insert' ELSE 'update' END AS action,
  a.temperature_2m_max, a.temperature_2m_min, a.temperature_2m_mean, a.precipitation_sum, a.wind_speed_10m_max, a.sunshine_duration
FROM after a LEFT JOIN before b ON a.location_id = b.location_id AND a.date = b.date
WHERE b.location_id IS NULL
  OR a.temperature_2m_max IS DISTINCT FROM b.temperature_2m_max
  OR a.temperature_2m_min IS DISTINCT FROM b.temperature_2m_min
  OR a.temperature_2m_mean IS DISTINCT FROM b.temperature_2m_mean
  OR a.precipitation_sum IS DISTINCT FROM b.precipitation_sum
  OR a.wind_speed_10m_max IS DISTINCT FROM b.wind_speed_10m_max
  OR a.sunshine_duration IS DISTINCT FROM b.sunshine_duration
