-- Row, undated-row, missing-value and NaN counts per location.
SELECT location_id, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS null_date,
  count(*) FILTER (WHERE temperature_2m_max IS NULL OR isnan(temperature_2m_max)) AS null_temperature_2m_max,
  count(*) FILTER (WHERE temperature_2m_min IS NULL OR isnan(temperature_2m_min)) AS null_temperature_2m_min,
  count(*) FILTER (WHERE temperature_2m_mean IS NULL OR isnan(temperature_2m_mean)) AS null_temperature_2m_mean,
  count(*) FILTER (WHERE precipitation_sum IS NULL OR isnan(precipitation_sum)) AS null_precipitation_sum,
  count(*) FILTER (WHERE wind_speed_10m_max IS NULL OR isnan(wind_speed_10m_max)) AS null_wind_speed_10m_max,
  count(*) FILTER (WHERE sunshine_duration IS NULL OR isnan(sunshine_duration)) AS null_sunshine_duration,
  CAST(count(*) FILTER (WHERE isnan(temperature_2m_max)) + count(*) FILTER (WHERE isnan(temperature_2m_min)) + count(*) FILTER (WHERE isnan(temperature_2m_mean)) + count(*) FILTER (WHERE isnan(precipitation_sum)) + count(*) FILTER (WHERE isnan(wind_speed_10m_max)) + count(*) FILTER (WHERE isnan(sunshine_duration)) AS BIGINT) AS nan_values
FROM observations GROUP BY location_id
