-- Spells of consecutive days without rain, by the latest landed value of each day.
WITH obs AS (
  SELECT location_id, run_id, date, loaded_at,
    CASE WHEN NOT isnan(temperature_2m_max) THEN temperature_2m_max END AS temperature_2m_max,
    CASE WHEN NOT isnan(temperature_2m_min) THEN temperature_2m_min END AS temperature_2m_min,
    CASE WHEN NOT isnan(temperature_2m_mean) THEN temperature_2m_mean END AS temperature_2m_mean,
    CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END AS precipitation_sum,
    CASE WHEN NOT isnan(wind_speed_10m_max) THEN wind_speed_10m_max END AS wind_speed_10m_max,
    CASE WHEN NOT isnan(sunshine_duration) THEN sunshine_duration END AS sunshine_duration
  FROM observations WHERE date IS NOT NULL
),
latest AS (
  SELECT * FROM obs
  QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY loaded_at DESC, run_id DESC, temperature_2m_max DESC NULLS LAST, temperature_2m_min DESC NULLS LAST, temperature_2m_mean DESC NULLS LAST, precipitation_sum DESC NULLS LAST, wind_speed_10m_max DESC NULLS LAST, sunshine_duration DESC NULLS LAST) = 1
),
dry AS (
  SELECT location_id, date, date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INTEGER) AS spell
  FROM latest WHERE precipitation_sum <= 0
)
SELECT location_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM dry GROUP BY location_id, spell
