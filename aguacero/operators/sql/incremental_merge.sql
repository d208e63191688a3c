-- Latest landed row per location and day.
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
  SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY loaded_at DESC, run_id DESC, temperature_2m_max DESC NULLS LAST, temperature_2m_min DESC NULLS LAST, temperature_2m_mean DESC NULLS LAST, precipitation_sum DESC NULLS LAST, wind_speed_10m_max DESC NULLS LAST, sunshine_duration DESC NULLS LAST) AS rn
  FROM obs WHERE date IS NOT NULL
) WHERE rn = 1
