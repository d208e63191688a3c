-- Rows read, kept and removed per location, and summary rows.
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
dedup AS (SELECT DISTINCT * FROM daily)
SELECT r.location_id, r.rows_read, k.rows_kept, r.rows_read - k.rows_kept AS rows_removed,
  k.monthly_rows, k.seasonal_rows
FROM (SELECT location_id, count(*) AS rows_read FROM daily GROUP BY location_id) r
JOIN (SELECT location_id, count(*) AS rows_kept, count(DISTINCT date_trunc('month', date)) AS monthly_rows,
  count(DISTINCT CASE WHEN month(date) IN (12, 1, 2) THEN 'Invierno' WHEN month(date) IN (3, 4, 5) THEN 'Primavera' WHEN month(date) IN (6, 7, 8) THEN 'Verano' ELSE 'Otoño' END) AS seasonal_rows FROM dedup GROUP BY location_id) k USING (location_id)
