-- Header fields of every CSV file with their normalised names and collisions.
WITH h AS (
  SELECT file_id, string_split(regexp_replace(split_part(content, chr(10), 1), chr(13) || '$', ''), ',') AS names
  FROM csv_files
), f AS (
  SELECT file_id, names, unnest(names) AS original, unnest(range(len(names))) AS position FROM h
)
SELECT file_id, CAST(position AS INTEGER) AS position, original,
  replace(lower(original), ' ', '_') AS normalized,
  len(list_filter(names, lambda x: replace(lower(x), ' ', '_') = replace(lower(original), ' ', '_'))) > 1 AS collides
FROM f
