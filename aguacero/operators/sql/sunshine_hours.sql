-- Distinct stored sunshine durations and their value in hours (two decimals, ties to even).
SELECT DISTINCT sunshine_duration,
  round_even(sunshine_duration / 3600 * 100, 0) / 100 + 0.0 AS sunshine_hours
FROM observations WHERE sunshine_duration IS NOT NULL AND NOT isnan(sunshine_duration)
