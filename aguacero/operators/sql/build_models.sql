-- Model-profile monthly mart, exact decimals rounded half away from zero.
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
),
intm AS (
  SELECT location_id, date, temp_max, temp_min, temp_mean, precipitation_sum, precipitation_clean,
    wind_speed_max, sunshine_hours,
    CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) AS INTEGER) AS weekday,
    strftime(date, '%b') AS month_name,
    CASE WHEN month(date) IN (12, 1, 2) THEN 'Invierno' WHEN month(date) IN (3, 4, 5) THEN 'Primavera' WHEN month(date) IN (6, 7, 8) THEN 'Verano' ELSE 'Otoño' END AS season,
    CAST(round(CAST(CAST(temp_max AS VARCHAR) AS DECIMAL(38, 18)) - CAST(CAST(temp_min AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS temp_range,
    CASE WHEN precipitation_clean = 0 THEN 'Sin lluvia' WHEN precipitation_clean < 1 THEN 'Inapreciable' WHEN precipitation_clean < 10 THEN 'Lluvia débil' WHEN precipitation_clean < 30 THEN 'Lluvia moderada' ELSE 'Lluvia intensa' END AS rain_category
  FROM stg
),
agg AS (
  SELECT location_id, year, month, month_name,
    sum(CAST(CAST(temp_mean AS VARCHAR) AS DECIMAL(38, 18))) AS s_temp_media,
    count(temp_mean) AS n_temp_media,
    CAST(CAST(max(temp_max) AS VARCHAR) AS DECIMAL(38, 18)) AS s_temp_max,
    CAST(CAST(min(temp_min) AS VARCHAR) AS DECIMAL(38, 18)) AS s_temp_min,
    sum(CAST(CAST(precipitation_clean AS VARCHAR) AS DECIMAL(38, 18))) AS s_precipitacion_total,
    CAST(count(*) FILTER (WHERE precipitation_clean > 0) AS BIGINT) AS dias_con_lluvia,
    sum(CAST(CAST(sunshine_hours AS VARCHAR) AS DECIMAL(38, 18))) AS s_horas_sol_media,
    count(sunshine_hours) AS n_horas_sol_media
  FROM intm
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
    OR (2 * r_temp_media = n_temp_media * 0.01 AND s_temp_media >= 0) THEN 1 ELSE 0 END) / 100.0 END AS temp_media,
  CAST(round(s_temp_max, 2) AS DOUBLE) AS temp_max,
  CAST(round(s_temp_min, 2) AS DOUBLE) AS temp_min,
  CAST(round(s_precipitacion_total, 2) AS DOUBLE) AS precipitacion_total,
  dias_con_lluvia,
  CASE WHEN n_horas_sol_media > 0 THEN (q_horas_sol_media + CASE WHEN 2 * r_horas_sol_media > n_horas_sol_media * 0.01
    OR (2 * r_horas_sol_media = n_horas_sol_media * 0.01 AND s_horas_sol_media >= 0) THEN 1 ELSE 0 END) / 100.0 END AS horas_sol_media
FROM parts
