-- Per CSV file: normalised header, missing columns, line counts and line endings.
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
)
SELECT file_id, location_id, header, missing, list_contains(header, 'sunshine_duration') AS sunshine_seconds,
  CAST(len(lines) - 1 AS BIGINT) AS lines,
  CAST(len(lines) - 1 - len(list_distinct(lines[2:])) AS BIGINT) AS repeated_lines,
  contains(content, chr(13) || chr(10)) AS crlf
FROM m
