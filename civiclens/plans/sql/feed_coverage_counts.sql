-- In-window and all-time counts per feed category, before the coordinate filter.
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
),
req AS (
  SELECT w.category, count(t.category) FILTER (WHERE t.requested_datetime >= w.ws AND t.requested_datetime < w.we)
           AS in_window, count(t.category) AS all_time
  FROM win w LEFT JOIN tagged t ON t.category = w.category GROUP BY ALL
),
inc0 AS (SELECT DISTINCT ON (row_id) * FROM incidents),
itagged AS (
  SELECT 'violent_crimes' AS category, * FROM inc0
    WHERE incident_category IN ('Homicide', 'Robbery', 'Assault', 'Sex Offense')
  UNION ALL SELECT 'property_crimes', * FROM inc0
    WHERE incident_category IN ('Burglary', 'Larceny Theft', 'Motor Vehicle Theft', 'Arson')
  UNION ALL SELECT 'drug_offenses', * FROM inc0 WHERE incident_category = 'Drug Offense'
  UNION ALL SELECT 'vehicle_related', * FROM inc0
    WHERE incident_category IN ('Traffic Collision', 'Traffic Violation', 'Motor Vehicle Theft')
  UNION ALL SELECT 'firearms', * FROM inc0
    WHERE incident_category IN ('Weapons Carrying Etc', 'Weapons Offense')
       OR incident_subcategory IN ('Robbery - Armed with Gun', 'Assault - Gun', 'Assault with a Gun',
                                   'Discharge of a Firearm', 'Illegal Discharge of a Firearm')
),
tagged_rows AS (SELECT category, incident_date AS ts, year(incident_date) AS y FROM tagged),
spine AS (SELECT category, m FROM (VALUES ('violent_crimes'), ('property_crimes'), ('drug_offenses'), ('vehicle_related'), ('firearms')) c(category) CROSS JOIN range(1, 13) r(m)),
counts AS (
  SELECT category, month(ts) AS m, sum(CASE WHEN y = 2020 THEN 1 END)::BIGINT AS "2020", sum(CASE WHEN y = 2021 THEN 1 END)::BIGINT AS "2021",
    sum(CASE WHEN y = 2022 THEN 1 END)::BIGINT AS "2022", sum(CASE WHEN y = 2023 THEN 1 END)::BIGINT AS "2023",
    sum(CASE WHEN y = 2024 THEN 1 END)::BIGINT AS "2024", sum(CASE WHEN y = 2025 THEN 1 END)::BIGINT AS "2025"
  FROM tagged_rows GROUP BY ALL
),
ianch AS (SELECT category, CAST(max(incident_date) AS DATE) AS a FROM itagged GROUP BY ALL),
iwin AS (
  SELECT c.category, coalesce(anch.a - 7, DATE '2025-12-01' - 7) AS first_day,
         coalesce(anch.a, DATE '2025-12-01') AS last_day,
         CAST(coalesce(anch.a - 7, DATE '2025-12-01' - 7) AS TIMESTAMP) AS ws,
         coalesce(CAST(anch.a AS TIMESTAMP), TIMESTAMP '2025-12-01 23:59:59') AS wl,
         coalesce(CAST(anch.a AS TIMESTAMP), TIMESTAMP '2025-12-01 23:59:59') AS ep
  FROM (VALUES ('violent_crimes'), ('property_crimes'), ('drug_offenses'), ('vehicle_related'), ('firearms')) c(category) LEFT JOIN ianch AS anch ON anch.category = c.category
),
irows AS (
  SELECT t.* EXCLUDE (latitude, longitude), CASE WHEN regexp_full_match(regexp_replace(t.latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(t.latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(regexp_replace(t.longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(t.longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
         round_even((epoch_us(w.ep) - epoch_us(t.incident_datetime)) / 1e6 / 86400.0 * 10, 0) / 10 + 0.0
           AS days_ago
  FROM itagged t JOIN iwin w ON w.category = t.category
  WHERE t.incident_date >= w.ws AND t.incident_date <= w.wl
    AND CASE WHEN regexp_full_match(regexp_replace(t.latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(t.latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(t.longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(t.longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL
),
inc_ids AS (
  SELECT DISTINCT t.category, t.row_id, t.incident_date >= w.ws AND t.incident_date <= w.wl AS inw
  FROM itagged t JOIN iwin w ON w.category = t.category
),
inc AS (
  SELECT w.category, count(i.row_id) FILTER (WHERE i.inw) AS in_window, count(i.row_id) AS all_time
  FROM iwin w LEFT JOIN inc_ids i ON i.category = w.category GROUP BY ALL
)
SELECT 'requests' AS feed, category, in_window, all_time FROM req
UNION ALL SELECT 'incidents', category, in_window, all_time FROM inc
