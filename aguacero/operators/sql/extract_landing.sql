-- Daily rows of the accepted responses of the run with the most successful responses.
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
)
SELECT payload_id, location_id, date, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, wind_speed_10m_max, sunshine_hours FROM rows
WHERE run_id = (SELECT run_id FROM busiest)
