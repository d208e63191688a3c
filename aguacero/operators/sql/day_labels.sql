-- Season and both rain categories of every landed row.
SELECT location_id, run_id, date, CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END AS precipitation_sum,
  CASE WHEN month(date) IN (12, 1, 2) THEN 'Invierno' WHEN month(date) IN (3, 4, 5) THEN 'Primavera' WHEN month(date) IN (6, 7, 8) THEN 'Verano' ELSE 'Otoño' END AS season,
  CASE WHEN CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END = 0 THEN 'Sin lluvia' WHEN CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END < 1 THEN 'Inapreciable' WHEN CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END < 10 THEN 'Lluvia débil' WHEN CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END < 30 THEN 'Lluvia moderada' ELSE 'Lluvia intensa' END AS rain_category_frame,
  CASE WHEN coalesce(CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END, 0.0) = 0 THEN 'Sin lluvia' WHEN coalesce(CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END, 0.0) < 1 THEN 'Inapreciable' WHEN coalesce(CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END, 0.0) < 10 THEN 'Lluvia débil' WHEN coalesce(CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END, 0.0) < 30 THEN 'Lluvia moderada' ELSE 'Lluvia intensa' END AS rain_category_model
FROM observations
