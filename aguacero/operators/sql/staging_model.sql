-- Staging layer.
WITH stg AS (
  SELECT location_id, date,
    CASE WHEN NOT isnan(temperature_2m_max) THEN temperature_2m_max END AS temp_max,
    CASE WHEN NOT isnan(temperature_2m_min) THEN temperature_2m_min END AS temp_min,
    CASE WHEN NOT isnan(temperature_2m_mean) THEN temperature_2m_mean END AS temp_mean,
    CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END AS precipitation_sum,
    CASE WHEN NOT isnan(wind_speed_10m_max) THEN wind_speed_10m_max END AS wind_speed_max,
    CASE WHEN NOT isnan(sunshine_duration) THEN round_even(sunshine_duration / 3600 * 100, 0) / 100 + 0.0 END AS sunshine_hours,
    coalesce(CASE WHEN NOT isnan(temperature_2m_mean) THEN temperature_2m_mean END, 0.0) AS temp_mean_clean,
    coalesce(CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END, 0.0) AS precipitation_clean
  FROM observations WHERE date IS NOT NULL
)
SELECT * FROM stg
