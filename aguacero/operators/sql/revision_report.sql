-- Location-days landed with more than one distinct set of measures.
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
SELECT location_id, date, count(DISTINCT (temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, wind_speed_10m_max, sunshine_duration)) AS versions,
  count(DISTINCT run_id) AS fetches, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
  min(temperature_2m_mean) AS temp_mean_low, max(temperature_2m_mean) AS temp_mean_high,
  min(precipitation_sum) AS rain_low, max(precipitation_sum) AS rain_high
FROM obs WHERE date IS NOT NULL GROUP BY location_id, date
HAVING count(DISTINCT (temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, wind_speed_10m_max, sunshine_duration)) > 1
