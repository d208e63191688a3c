-- Current table after applying successful runs in order of run date and id.
WITH obs AS (
  SELECT location_id, run_id, date, loaded_at,
    CASE WHEN NOT isnan(temperature_2m_max) THEN temperature_2m_max END AS temperature_2m_max,
    CASE WHEN NOT isnan(temperature_2m_min) THEN temperature_2m_min END AS temperature_2m_min,
    CASE WHEN NOT isnan(temperature_2m_mean) THEN temperature_2m_mean END AS temperature_2m_mean,
    CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END AS precipitation_sum,
    CASE WHEN NOT isnan(wind_speed_10m_max) THEN wind_speed_10m_max END AS wind_speed_10m_max,
    CASE WHEN NOT isnan(sunshine_duration) THEN sunshine_duration END AS sunshine_duration
  FROM observations
)
SELECT location_id, date, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, wind_speed_10m_max, sunshine_duration, run_id, loaded_at FROM (
  SELECT o.*, row_number() OVER (PARTITION BY o.location_id, o.date ORDER BY r.as_of DESC, r.run_id DESC,
    o.loaded_at DESC, o.temperature_2m_max DESC NULLS LAST, o.temperature_2m_min DESC NULLS LAST, o.temperature_2m_mean DESC NULLS LAST, o.precipitation_sum DESC NULLS LAST, o.wind_speed_10m_max DESC NULLS LAST, o.sunshine_duration DESC NULLS LAST) AS rn
  FROM obs o JOIN fetch_runs r ON o.run_id = r.run_id AND r.state = 'success'
  WHERE o.date IS NOT NULL
) WHERE rn = 1
