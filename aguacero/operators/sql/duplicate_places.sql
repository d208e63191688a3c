-- Places registered again under a greater id, with the id to keep and what is stored under both.
WITH named AS (
  SELECT location_id, latitude, longitude, nfc_normalize(lower(nfc_normalize(trim(regexp_replace(name, ' +', ' ', 'g'))))) AS name
  FROM locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
again AS (
  SELECT DISTINCT a.location_id, k.keep_id FROM named a
  JOIN (SELECT latitude, longitude, name, min(location_id) AS keep_id FROM named GROUP BY ALL) k USING (latitude, longitude, name)
  WHERE a.location_id <> k.keep_id
)
SELECT location_id, keep_id,
  (SELECT count(*) FROM observations o WHERE o.location_id = again.location_id) AS rows,
  (SELECT count(DISTINCT o.date) FROM observations o JOIN observations k ON o.date = k.date
   WHERE o.location_id = again.location_id AND k.location_id = again.keep_id) AS shared_days
FROM again
