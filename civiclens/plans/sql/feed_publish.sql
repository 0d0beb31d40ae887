-- Feed rows published per request category; empty categories are not published.
WITH cur AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (
    PARTITION BY service_request_id
    ORDER BY updated_datetime DESC, requested_datetime DESC NULLS LAST,
      updated_datetime DESC NULLS LAST, closed_date DESC NULLS LAST,
      status_description DESC NULLS LAST, status_notes DESC NULLS LAST,
      agency_responsible DESC NULLS LAST, service_name DESC NULLS LAST,
      service_subtype DESC NULLS LAST, service_details DESC NULLS LAST, address DESC NULLS LAST,
      supervisor_district DESC NULLS LAST, neighborhoods_sffind_boundaries DESC NULLS LAST,
      police_district DESC NULLS LAST, source DESC NULLS LAST, lat DESC NULLS LAST,
      long DESC NULLS LAST) = 1
),
tagged AS (
  SELECT 'street_cleaning' AS category, * FROM cur WHERE service_name = 'Street and Sidewalk Cleaning'
  UNION ALL SELECT 'graffiti', * FROM cur WHERE service_name LIKE 'Graffiti%'
  UNION ALL SELECT 'encampments', * FROM cur WHERE service_name IN ('Encampment', 'Encampments')
  UNION ALL SELECT 'tree_maintenance', * FROM cur WHERE service_name = 'Tree Maintenance'
  UNION ALL SELECT 'abandoned_vehicles', * FROM cur
    WHERE service_subtype LIKE '%abandoned_vehicle%' OR service_name = 'Abandoned Vehicle'
  UNION ALL SELECT 'sewage_backups', * FROM cur
    WHERE service_name = 'Sewer' AND service_subtype = 'sewage_back-up_discharge'
  UNION ALL SELECT 'street_sidewalk_defects', * FROM cur
    WHERE service_name IN ('Sidewalk and Curb', 'Street Defect')
  UNION ALL SELECT 'human_waste', * FROM cur
    WHERE service_name = 'Street and Sidewalk Cleaning' AND service_details = 'human_waste_or_urine'
  UNION ALL SELECT 'noise_complaints', * FROM cur
    WHERE service_name = 'Noise' AND agency_responsible IN
      ('Noise Report', 'Entertainment Commission', 'DPH Environmental Health - Noise')
),
anch AS (SELECT category, CAST(max(requested_datetime) AS DATE) AS a FROM tagged GROUP BY ALL),
win AS (
  SELECT c.category, coalesce(anch.a, DATE '2025-12-01' - 2) AS first_day,
         coalesce(CAST(anch.a AS TIMESTAMP), CAST(DATE '2025-12-01' - 2 AS TIMESTAMP)) AS ws,
         coalesce(CAST(anch.a + 1 AS TIMESTAMP), TIMESTAMP '2025-12-01') AS we,
         coalesce(CAST(anch.a AS TIMESTAMP), CAST(DATE '2025-12-01' - 1 AS TIMESTAMP))
           + INTERVAL 86399 SECOND AS ep
  FROM (VALUES ('street_cleaning'), ('graffiti'), ('encampments'), ('tree_maintenance'), ('abandoned_vehicles'), ('sewage_backups'), ('street_sidewalk_defects'), ('human_waste'), ('noise_complaints')) c(category) LEFT JOIN anch ON anch.category = c.category
),
inwin AS (
  SELECT t.*, w.ep FROM tagged t JOIN win w ON w.category = t.category
  WHERE t.requested_datetime >= w.ws AND t.requested_datetime < w.we
),
rows AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(regexp_replace(long, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(long, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
         round_even((epoch_us(ep) - epoch_us(requested_datetime)) / 1e6 / 3600.0 * 10, 0) / 10 + 0.0
           AS hours_ago
  FROM inwin WHERE CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(long, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(long, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL
)
SELECT w.category, count(r.category) > 0 AS published, count(r.category) AS rows
FROM win w LEFT JOIN rows r ON r.category = w.category GROUP BY ALL
