-- Distinct daily rows.
WITH daily AS (
  SELECT location_id, date,
    CASE WHEN NOT isnan(temperature_2m_max) THEN temperature_2m_max END AS temperature_2m_max,
    CASE WHEN NOT isnan(temperature_2m_min) THEN temperature_2m_min END AS temperature_2m_min,
    CASE WHEN NOT isnan(temperature_2m_mean) THEN temperature_2m_mean END AS temperature_2m_mean,
    CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END AS precipitation_sum,
    CASE WHEN NOT isnan(wind_speed_10m_max) THEN wind_speed_10m_max END AS wind_speed_10m_max,
    CASE WHEN NOT isnan(sunshine_duration) THEN round_even(sunshine_duration / 3600 * 100, 0) / 100 + 0.0 END AS sunshine_hours
  FROM observations
)
SELECT DISTINCT * FROM daily
