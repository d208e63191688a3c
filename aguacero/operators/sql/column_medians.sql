-- Exact medians per location and numeric column after deduplication.
WITH daily AS (
  SELECT location_id, date,
    CASE WHEN NOT isnan(temperature_2m_max) THEN temperature_2m_max END AS temperature_2m_max,
    CASE WHEN NOT isnan(temperature_2m_min) THEN temperature_2m_min END AS temperature_2m_min,
    CASE WHEN NOT isnan(temperature_2m_mean) THEN temperature_2m_mean END AS temperature_2m_mean,
    CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END AS precipitation_sum,
    CASE WHEN NOT isnan(wind_speed_10m_max) THEN wind_speed_10m_max END AS wind_speed_10m_max,
    CASE WHEN NOT isnan(sunshine_duration) THEN round_even(sunshine_duration / 3600 * 100, 0) / 100 + 0.0 END AS sunshine_hours
  FROM observations
),
dedup AS (SELECT DISTINCT * FROM daily),
prof AS (
  SELECT location_id, count(*) AS rows,
    count(*) FILTER (WHERE temperature_2m_max IS NULL) AS nulls_temperature_2m_max, count(temperature_2m_max) AS nn_temperature_2m_max, median(temperature_2m_max) AS med_temperature_2m_max,
    count(*) FILTER (WHERE temperature_2m_min IS NULL) AS nulls_temperature_2m_min, count(temperature_2m_min) AS nn_temperature_2m_min, median(temperature_2m_min) AS med_temperature_2m_min,
    count(*) FILTER (WHERE temperature_2m_mean IS NULL) AS nulls_temperature_2m_mean, count(temperature_2m_mean) AS nn_temperature_2m_mean, median(temperature_2m_mean) AS med_temperature_2m_mean,
    count(*) FILTER (WHERE precipitation_sum IS NULL) AS nulls_precipitation_sum, count(precipitation_sum) AS nn_precipitation_sum, median(precipitation_sum) AS med_precipitation_sum,
    count(*) FILTER (WHERE wind_speed_10m_max IS NULL) AS nulls_wind_speed_10m_max, count(wind_speed_10m_max) AS nn_wind_speed_10m_max, median(wind_speed_10m_max) AS med_wind_speed_10m_max,
    count(*) FILTER (WHERE sunshine_hours IS NULL) AS nulls_sunshine_hours, count(sunshine_hours) AS nn_sunshine_hours, median(sunshine_hours) AS med_sunshine_hours
  FROM dedup GROUP BY location_id
)
SELECT location_id, 'temperature_2m_max' AS column_name, med_temperature_2m_max AS median, nn_temperature_2m_max AS non_null FROM prof UNION ALL
SELECT location_id, 'temperature_2m_min' AS column_name, med_temperature_2m_min AS median, nn_temperature_2m_min AS non_null FROM prof UNION ALL
SELECT location_id, 'temperature_2m_mean' AS column_name, med_temperature_2m_mean AS median, nn_temperature_2m_mean AS non_null FROM prof UNION ALL
SELECT location_id, 'precipitation_sum' AS column_name, med_precipitation_sum AS median, nn_precipitation_sum AS non_null FROM prof UNION ALL
SELECT location_id, 'wind_speed_10m_max' AS column_name, med_wind_speed_10m_max AS median, nn_wind_speed_10m_max AS non_null FROM prof UNION ALL
SELECT location_id, 'sunshine_hours' AS column_name, med_sunshine_hours AS median, nn_sunshine_hours AS non_null FROM prof
