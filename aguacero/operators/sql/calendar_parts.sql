-- Calendar attributes of each distinct observed date under both profiles.
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  CAST(day(date) AS INTEGER) AS day, strftime(date, '%B') AS month_name_frame, strftime(date, '%b') AS month_name_model,
  CAST(isodow(date) - 1 AS INTEGER) AS weekday_frame, CAST(dayofweek(date) AS INTEGER) AS weekday_model,
  CASE WHEN month(date) IN (12, 1, 2) THEN 'Invierno' WHEN month(date) IN (3, 4, 5) THEN 'Primavera' WHEN month(date) IN (6, 7, 8) THEN 'Verano' ELSE 'Otoño' END AS season
FROM (SELECT DISTINCT date FROM observations WHERE date IS NOT NULL) d
