-- Events delivered two or more times, with their first and last arrival.
SELECT event_id, COUNT(*) AS deliveries, MIN(ingest_time) AS first_ingest, MAX(ingest_time) AS last_ingest
FROM line_feed GROUP BY event_id HAVING COUNT(*) >= 2
