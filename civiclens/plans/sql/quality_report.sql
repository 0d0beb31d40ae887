-- Row count, newest time and fully repeated rows of each event table, with flags.
WITH stats AS (
  SELECT 'service_requests' AS table_name, count(*) AS rows, max(requested_datetime) AS newest,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM service_requests)) AS repeated_rows
  FROM service_requests
  UNION ALL SELECT 'incidents' AS table_name, count(*) AS rows, max(incident_datetime) AS newest,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incidents)) AS repeated_rows
  FROM incidents
  UNION ALL SELECT 'permits' AS table_name, count(*) AS rows, max(filed_date) AS newest,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM permits)) AS repeated_rows
  FROM permits
  UNION ALL SELECT 'businesses' AS table_name, count(*) AS rows, max(location_start_date) AS newest,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM businesses)) AS repeated_rows
  FROM businesses
)
SELECT table_name, rows, newest, repeated_rows, rows < 10 AS too_few,
       newest IS NULL OR newest < TIMESTAMP '2025-12-01 00:00' - INTERVAL 48 HOUR AS stale,
       repeated_rows > 0 AS has_repeats
FROM stats
