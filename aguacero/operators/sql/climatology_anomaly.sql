-- Departure of each day's mean temperature from its location's calendar-month mean.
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
med AS (
  SELECT location_id,
    median(temperature_2m_max) AS m_temperature_2m_max,
    median(temperature_2m_min) AS m_temperature_2m_min,
    median(temperature_2m_mean) AS m_temperature_2m_mean,
    median(precipitation_sum) AS m_precipitation_sum,
    median(wind_speed_10m_max) AS m_wind_speed_10m_max,
    median(sunshine_hours) AS m_sunshine_hours
  FROM dedup GROUP BY location_id
),
clean AS (
  SELECT d.location_id, d.date,
    coalesce(d.temperature_2m_max, m.m_temperature_2m_max) AS temperature_2m_max,
    coalesce(d.temperature_2m_min, m.m_temperature_2m_min) AS temperature_2m_min,
    coalesce(d.temperature_2m_mean, m.m_temperature_2m_mean) AS temperature_2m_mean,
    coalesce(d.precipitation_sum, m.m_precipitation_sum) AS precipitation_sum,
    coalesce(d.wind_speed_10m_max, m.m_wind_speed_10m_max) AS wind_speed_10m_max,
    coalesce(d.sunshine_hours, m.m_sunshine_hours) AS sunshine_hours
  FROM dedup d JOIN med m USING (location_id)
),
enriched AS (
  SELECT *,
    CAST(year(date) AS INTEGER) AS year,
    CAST(month(date) AS INTEGER) AS month,
    CAST(day(date) AS INTEGER) AS day,
    strftime(date, '%B') AS month_name,
    CAST(isodow(date) - 1 AS INTEGER) AS weekday,
    CASE WHEN month(date) IN (12, 1, 2) THEN 'Invierno' WHEN month(date) IN (3, 4, 5) THEN 'Primavera' WHEN month(date) IN (6, 7, 8) THEN 'Verano' ELSE 'Otoño' END AS season,
    round_even((temperature_2m_max - temperature_2m_min) * 100, 0) / 100 + 0.0 AS temp_range,
    CASE WHEN precipitation_sum = 0 THEN 'Sin lluvia' WHEN precipitation_sum < 1 THEN 'Inapreciable' WHEN precipitation_sum < 10 THEN 'Lluvia débil' WHEN precipitation_sum < 30 THEN 'Lluvia moderada' ELSE 'Lluvia intensa' END AS rain_category
  FROM clean
),
clim AS (SELECT location_id, month, CAST(avg(CAST(CAST(temperature_2m_mean AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) AS climatology
  FROM enriched WHERE date IS NOT NULL GROUP BY location_id, month)
SELECT e.location_id, e.date, e.temperature_2m_mean, c.climatology, e.temperature_2m_mean - c.climatology AS anomaly
FROM enriched e JOIN clim c USING (location_id, month)
WHERE e.date IS NOT NULL AND e.temperature_2m_mean IS NOT NULL
