-- Requests of a run and location without any 200 response.
SELECT run_id, location_id, count(*) AS attempts,
  arg_max(http_status, (requested_at, attempt, payload_id)) AS last_status,
  min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM payloads GROUP BY run_id, location_id HAVING count(*) FILTER (WHERE http_status = 200) = 0
