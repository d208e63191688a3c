-- Per scheduled run: state, responses, rejections and landed rows.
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
resp AS (SELECT run_id, count(*) AS payloads, count(*) FILTER (WHERE http_status = 200) AS ok_payloads
  FROM payloads GROUP BY run_id),
rej AS (SELECT run_id, count(*) AS rejected FROM checked WHERE reason IS NOT NULL GROUP BY run_id),
obs AS (SELECT run_id, count(*) AS observation_rows, count(DISTINCT location_id) AS locations
  FROM observations GROUP BY run_id)
SELECT r.run_id, r.as_of, r.state, coalesce(resp.payloads, 0) AS payloads,
  coalesce(resp.ok_payloads, 0) AS ok_payloads, coalesce(rej.rejected, 0) AS rejected,
  coalesce(obs.observation_rows, 0) AS observation_rows, coalesce(obs.locations, 0) AS locations
FROM fetch_runs r LEFT JOIN resp USING (run_id) LEFT JOIN rej USING (run_id) LEFT JOIN obs USING (run_id)
