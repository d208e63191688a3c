-- The six most recent monthly summary rows of each location, ascending.
WITH monthly AS (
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
agg AS (
  SELECT location_id, year, month, month_name,
    sum(CAST(CAST(temperature_2m_mean AS VARCHAR) AS DECIMAL(38, 18))) AS s_temp_media,
    count(temperature_2m_mean) AS n_temp_media,
    CAST(CAST(max(temperature_2m_max) AS VARCHAR) AS DECIMAL(38, 18)) AS s_temp_max,
    CAST(CAST(min(temperature_2m_min) AS VARCHAR) AS DECIMAL(38, 18)) AS s_temp_min,
    coalesce(sum(CAST(CAST(precipitation_sum AS VARCHAR) AS DECIMAL(38, 18))), CAST(0 AS DECIMAL(38, 18))) AS s_precipitacion_total,
    CAST(count(*) FILTER (WHERE precipitation_sum > 0) AS BIGINT) AS dias_con_lluvia,
    sum(CAST(CAST(sunshine_hours AS VARCHAR) AS DECIMAL(38, 18))) AS s_horas_sol_media,
    count(sunshine_hours) AS n_horas_sol_media
  FROM enriched WHERE date IS NOT NULL
  GROUP BY location_id, year, month, month_name
),
parts AS (
  SELECT *,
    ((s_temp_media % (n_temp_media * 0.01)) + n_temp_media * 0.01) % (n_temp_media * 0.01) AS r_temp_media,
    round((s_temp_media - ((s_temp_media % (n_temp_media * 0.01)) + n_temp_media * 0.01) % (n_temp_media * 0.01)) / (n_temp_media * 0.01)) AS q_temp_media,
    ((s_horas_sol_media % (n_horas_sol_media * 0.01)) + n_horas_sol_media * 0.01) % (n_horas_sol_media * 0.01) AS r_horas_sol_media,
    round((s_horas_sol_media - ((s_horas_sol_media % (n_horas_sol_media * 0.01)) + n_horas_sol_media * 0.01) % (n_horas_sol_media * 0.01)) / (n_horas_sol_media * 0.01)) AS q_horas_sol_media
  FROM agg
)
SELECT location_id, year, month, month_name,
  CASE WHEN n_temp_media > 0 THEN (q_temp_media + CASE WHEN 2 * r_temp_media > n_temp_media * 0.01
    OR (2 * r_temp_media = n_temp_media * 0.01 AND q_temp_media % 2 <> 0) THEN 1 ELSE 0 END) / 100.0 END AS temp_media,
  CAST(round_even(s_temp_max, 2) AS DOUBLE) AS temp_max,
  CAST(round_even(s_temp_min, 2) AS DOUBLE) AS temp_min,
  CAST(round_even(s_precipitacion_total, 2) AS DOUBLE) AS precipitacion_total,
  dias_con_lluvia,
  CASE WHEN n_horas_sol_media > 0 THEN (q_horas_sol_media + CASE WHEN 2 * r_horas_sol_media > n_horas_sol_media * 0.01
    OR (2 * r_horas_sol_media = n_horas_sol_media * 0.01 AND q_horas_sol_media % 2 <> 0) THEN 1 ELSE 0 END) / 100.0 END AS horas_sol_media
FROM parts
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY year DESC, month DESC) AS rn
  FROM monthly
) WHERE rn <= 6
ORDER BY location_id, year, month
