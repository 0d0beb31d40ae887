-- Located permits of each milestone's trailing week.
WITH p AS (SELECT DISTINCT ON (record_id) * FROM permits),
ev AS (
  SELECT 'issued' AS category, issued_date AS event_datetime, * FROM p WHERE issued_date IS NOT NULL
  UNION ALL
  SELECT 'completed', completed_date, * FROM p WHERE completed_date IS NOT NULL
),
anch AS (SELECT category, CAST(max(event_datetime) AS DATE) AS a FROM ev GROUP BY ALL),
win AS (
  SELECT c.category, coalesce(anch.a - 7, DATE '2025-12-01' - 7) AS first_day,
         coalesce(anch.a, DATE '2025-12-01') AS last_day
  FROM (VALUES ('issued'), ('completed')) c(category) LEFT JOIN anch ON anch.category = c.category
),
rows AS (
  SELECT ev.*, struct_extract(location, 'coordinates')[2] AS latitude,
         struct_extract(location, 'coordinates')[1] AS longitude
  FROM ev JOIN win w ON w.category = ev.category
  WHERE ev.event_datetime >= CAST(w.first_day AS TIMESTAMP) AND ev.event_datetime <= CAST(w.last_day AS TIMESTAMP)
    AND struct_extract(location, 'coordinates')[2] IS NOT NULL
    AND struct_extract(location, 'coordinates')[1] IS NOT NULL
)
SELECT category, record_id, event_datetime, latitude, longitude FROM rows
