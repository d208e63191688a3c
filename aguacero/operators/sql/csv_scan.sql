-- Typed daily rows of every CSV file carrying the required columns, bound by header name.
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
)
SELECT * FROM csv_rows
