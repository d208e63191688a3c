-- Monthly summary of the cleaned rows of the run with the most successful responses.
WITH checked AS (
  SELECT payload_id, run_id, location_id, body,
    CASE
      WHEN body IS NULL THEN 'body_null'
      WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
      WHEN json_type(body, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
      WHEN json_type(body, '$.daily.time') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.temperature_2m_max') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.temperature_2m_min') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.temperature_2m_mean') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.precipitation_sum') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.wind_speed_10m_max') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.sunshine_duration') IS DISTINCT FROM 'ARRAY' THEN 'missing_array'
      WHEN json_array_length(body, '$.daily.temperature_2m_max') <> json_array_length(body, '$.daily.time') OR json_array_length(body, '$.daily.temperature_2m_min') <> json_array_length(body, '$.daily.time') OR json_array_length(body, '$.daily.temperature_2m_mean') <> json_array_length(body, '$.daily.time') OR json_array_length(body, '$.daily.precipitation_sum') <> json_array_length(body, '$.daily.time') OR json_array_length(body, '$.daily.wind_speed_10m_max') <> json_array_length(body, '$.daily.time') OR json_array_length(body, '$.daily.sunshine_duration') <> json_array_length(body, '$.daily.time') THEN 'length_mismatch'
      WHEN coalesce(list_bool_or(list_transform(json_extract(body, '$.daily.time[*]'), lambda e: json_type(e) <> 'VARCHAR'
        OR NOT regexp_matches(e ->> '$', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR TRY_CAST(e ->> '$' AS DATE) IS NULL)), false)
        THEN 'bad_date'
      WHEN coalesce(list_bool_or(list_transform(json_extract(body, '$.daily.temperature_2m_max[*]'), lambda e: json_type(e) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))), false) OR coalesce(list_bool_or(list_transform(json_extract(body, '$.daily.temperature_2m_min[*]'), lambda e: json_type(e) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))), false) OR coalesce(list_bool_or(list_transform(json_extract(body, '$.daily.temperature_2m_mean[*]'), lambda e: json_type(e) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))), false) OR coalesce(list_bool_or(list_transform(json_extract(body, '$.daily.precipitation_sum[*]'), lambda e: json_type(e) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))), false) OR coalesce(list_bool_or(list_transform(json_extract(body, '$.daily.wind_speed_10m_max[*]'), lambda e: json_type(e) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))), false) OR coalesce(list_bool_or(list_transform(json_extract(body, '$.daily.sunshine_duration[*]'), lambda e: json_type(e) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))), false) THEN 'bad_value'
    END AS reason
  FROM payloads WHERE http_status = 200
),
rows AS (
  SELECT payload_id, run_id, location_id,
    CAST(json_extract_string(body, '$.daily.time[' || i || ']') AS DATE) AS date,
    CAST(json_extract(body, '$.daily.temperature_2m_max[' || i || ']') AS DOUBLE) AS temperature_2m_max,
    CAST(json_extract(body, '$.daily.temperature_2m_min[' || i || ']') AS DOUBLE) AS temperature_2m_min,
    CAST(json_extract(body, '$.daily.temperature_2m_mean[' || i || ']') AS DOUBLE) AS temperature_2m_mean,
    CAST(json_extract(body, '$.daily.precipitation_sum[' || i || ']') AS DOUBLE) AS precipitation_sum,
    CAST(json_extract(body, '$.daily.wind_speed_10m_max[' || i || ']') AS DOUBLE) AS wind_speed_10m_max,
    round_even(CAST(json_extract(body, '$.daily.sunshine_duration[' || i || ']') AS DOUBLE) / 3600 * 100, 0) / 100 + 0.0 AS sunshine_hours
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.daily.time') AS BIGINT))) AS i FROM checked WHERE reason IS NULL)
),
busiest AS (
  SELECT run_id FROM payloads WHERE http_status = 200 GROUP BY run_id
  ORDER BY count(*) DESC, run_id DESC LIMIT 1
),
daily AS (
  SELECT location_id, date, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, wind_speed_10m_max, sunshine_hours FROM rows
  WHERE run_id = (SELECT run_id FROM busiest)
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
