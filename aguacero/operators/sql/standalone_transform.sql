-- Monthly summary of the cleaned rows of all CSV files.
WITH f AS (
  SELECT file_id, location_id, content,
    list_transform(string_split(content, chr(10)), lambda l: regexp_replace(l, chr(13) || '$', '')) AS raw_lines
  FROM csv_files
),
g AS (
  SELECT *, CASE WHEN raw_lines[-1] = '' THEN raw_lines[1:len(raw_lines) - 1] ELSE raw_lines END AS lines FROM f
),
h AS (
  SELECT *, list_transform(string_split(lines[1], ','), lambda x: replace(lower(x), ' ', '_')) AS header FROM g
),
m AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN NOT list_contains(header, 'date') THEN 'date' END,
      CASE WHEN NOT list_contains(header, 'temperature_2m_max') THEN 'temperature_2m_max' END,
      CASE WHEN NOT list_contains(header, 'temperature_2m_min') THEN 'temperature_2m_min' END,
      CASE WHEN NOT list_contains(header, 'temperature_2m_mean') THEN 'temperature_2m_mean' END,
      CASE WHEN NOT list_contains(header, 'precipitation_sum') THEN 'precipitation_sum' END,
      CASE WHEN NOT list_contains(header, 'wind_speed_10m_max') THEN 'wind_speed_10m_max' END,
      CASE WHEN NOT list_contains(header, 'sunshine_hours') AND NOT list_contains(header, 'sunshine_duration') THEN 'sunshine' END
    ], lambda x: x IS NOT NULL)) AS missing
  FROM h
),
cells AS (
  SELECT file_id, location_id, header, string_split(line, ',') AS cells
  FROM (SELECT file_id, location_id, header, unnest(lines[2:]) AS line FROM m WHERE len(missing) = 0)
),
csv_rows AS (
  SELECT file_id, location_id, TRY_CAST((CASE WHEN list_position(header, 'date') > 0 AND cells[list_position(header, 'date')] NOT IN ('', 'NA', 'NaN') THEN cells[list_position(header, 'date')] END) AS DATE) AS date,
    TRY_CAST((CASE WHEN list_position(header, 'temperature_2m_max') > 0 AND cells[list_position(header, 'temperature_2m_max')] NOT IN ('', 'NA', 'NaN') THEN cells[list_position(header, 'temperature_2m_max')] END) AS DOUBLE) AS temperature_2m_max,
    TRY_CAST((CASE WHEN list_position(header, 'temperature_2m_min') > 0 AND cells[list_position(header, 'temperature_2m_min')] NOT IN ('', 'NA', 'NaN') THEN cells[list_position(header, 'temperature_2m_min')] END) AS DOUBLE) AS temperature_2m_min,
    TRY_CAST((CASE WHEN list_position(header, 'temperature_2m_mean') > 0 AND cells[list_position(header, 'temperature_2m_mean')] NOT IN ('', 'NA', 'NaN') THEN cells[list_position(header, 'temperature_2m_mean')] END) AS DOUBLE) AS temperature_2m_mean,
    TRY_CAST((CASE WHEN list_position(header, 'precipitation_sum') > 0 AND cells[list_position(header, 'precipitation_sum')] NOT IN ('', 'NA', 'NaN') THEN cells[list_position(header, 'precipitation_sum')] END) AS DOUBLE) AS precipitation_sum,
    TRY_CAST((CASE WHEN list_position(header, 'wind_speed_10m_max') > 0 AND cells[list_position(header, 'wind_speed_10m_max')] NOT IN ('', 'NA', 'NaN') THEN cells[list_position(header, 'wind_speed_10m_max')] END) AS DOUBLE) AS wind_speed_10m_max,
    CASE WHEN list_contains(header, 'sunshine_hours') THEN TRY_CAST((CASE WHEN list_position(header, 'sunshine_hours') > 0 AND cells[list_position(header, 'sunshine_hours')] NOT IN ('', 'NA', 'NaN') THEN cells[list_position(header, 'sunshine_hours')] END) AS DOUBLE)
      ELSE round_even(TRY_CAST((CASE WHEN list_position(header, 'sunshine_duration') > 0 AND cells[list_position(header, 'sunshine_duration')] NOT IN ('', 'NA', 'NaN') THEN cells[list_position(header, 'sunshine_duration')] END) AS DOUBLE) / 3600 * 100, 0) / 100 + 0.0 END AS sunshine_hours,
    TRY_CAST((CASE WHEN list_position(header, 'snowfall_sum') > 0 AND cells[list_position(header, 'snowfall_sum')] NOT IN ('', 'NA', 'NaN') THEN cells[list_position(header, 'snowfall_sum')] END) AS DOUBLE) AS snowfall_sum
  FROM cells
),
daily AS (SELECT location_id, date, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, wind_speed_10m_max, sunshine_hours, snowfall_sum FROM csv_rows),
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
ORDER BY location_id, year, month
