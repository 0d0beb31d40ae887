-- One caption per feed and category with rows: row count, window date or range, and update note.
WITH req_cur AS (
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
req_tagged AS (
  SELECT 'street_cleaning' AS category, * FROM req_cur WHERE service_name = 'Street and Sidewalk Cleaning'
  UNION ALL SELECT 'graffiti', * FROM req_cur WHERE service_name LIKE 'Graffiti%'
  UNION ALL SELECT 'encampments', * FROM req_cur WHERE service_name IN ('Encampment', 'Encampments')
  UNION ALL SELECT 'tree_maintenance', * FROM req_cur WHERE service_name = 'Tree Maintenance'
  UNION ALL SELECT 'abandoned_vehicles', * FROM req_cur
    WHERE service_subtype LIKE '%abandoned_vehicle%' OR service_name = 'Abandoned Vehicle'
  UNION ALL SELECT 'sewage_backups', * FROM req_cur
    WHERE service_name = 'Sewer' AND service_subtype = 'sewage_back-up_discharge'
  UNION ALL SELECT 'street_sidewalk_defects', * FROM req_cur
    WHERE service_name IN ('Sidewalk and Curb', 'Street Defect')
  UNION ALL SELECT 'human_waste', * FROM req_cur
    WHERE service_name = 'Street and Sidewalk Cleaning' AND service_details = 'human_waste_or_urine'
  UNION ALL SELECT 'noise_complaints', * FROM req_cur
    WHERE service_name = 'Noise' AND agency_responsible IN
      ('Noise Report', 'Entertainment Commission', 'DPH Environmental Health - Noise')
),
req_anch AS (SELECT category, CAST(max(requested_datetime) AS DATE) AS a FROM req_tagged GROUP BY ALL),
req_win AS (
  SELECT c.category, coalesce(req_anch.a, DATE '2025-12-01' - 2) AS first_day,
         coalesce(CAST(req_anch.a AS TIMESTAMP), CAST(DATE '2025-12-01' - 2 AS TIMESTAMP)) AS ws,
         coalesce(CAST(req_anch.a + 1 AS TIMESTAMP), TIMESTAMP '2025-12-01') AS we,
         coalesce(CAST(req_anch.a AS TIMESTAMP), CAST(DATE '2025-12-01' - 1 AS TIMESTAMP))
           + INTERVAL 86399 SECOND AS ep
  FROM (VALUES ('street_cleaning'), ('graffiti'), ('encampments'), ('tree_maintenance'), ('abandoned_vehicles'), ('sewage_backups'), ('street_sidewalk_defects'), ('human_waste'), ('noise_complaints')) c(category) LEFT JOIN req_anch ON req_anch.category = c.category
),
req_inwin AS (
  SELECT t.*, w.ep FROM req_tagged t JOIN req_win w ON w.category = t.category
  WHERE t.requested_datetime >= w.ws AND t.requested_datetime < w.we
),
req_rows AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(regexp_replace(long, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(long, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
         round_even((epoch_us(ep) - epoch_us(requested_datetime)) / 1e6 / 3600.0 * 10, 0) / 10 + 0.0
           AS hours_ago
  FROM req_inwin WHERE CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(long, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(long, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL
),
req_cap AS (
  SELECT 'requests' AS feed, w.category AS category,
         format('{:,}', (SELECT count(*) FROM req_rows r WHERE r.category = w.category)) AS count_label,
         ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(w.first_day)] || ' ' || day(w.first_day) || ', ' || year(w.first_day) AS date_label, 'Showing {count} reports from {date}.' AS template
  FROM req_win w
),
inc_inc AS (SELECT DISTINCT ON (row_id) * FROM incidents),
inc_tagged AS (
  SELECT 'violent_crimes' AS category, * FROM inc_inc
    WHERE incident_category IN ('Homicide', 'Robbery', 'Assault', 'Sex Offense')
  UNION ALL SELECT 'property_crimes', * FROM inc_inc
    WHERE incident_category IN ('Burglary', 'Larceny Theft', 'Motor Vehicle Theft', 'Arson')
  UNION ALL SELECT 'drug_offenses', * FROM inc_inc WHERE incident_category = 'Drug Offense'
  UNION ALL SELECT 'vehicle_related', * FROM inc_inc
    WHERE incident_category IN ('Traffic Collision', 'Traffic Violation', 'Motor Vehicle Theft')
  UNION ALL SELECT 'firearms', * FROM inc_inc
    WHERE incident_category IN ('Weapons Carrying Etc', 'Weapons Offense')
       OR incident_subcategory IN ('Robbery - Armed with Gun', 'Assault - Gun', 'Assault with a Gun',
                                   'Discharge of a Firearm', 'Illegal Discharge of a Firearm')
),
tagged_rows AS (SELECT category, incident_date AS ts, year(incident_date) AS y FROM inc_tagged),
spine AS (SELECT category, m FROM (VALUES ('violent_crimes'), ('property_crimes'), ('drug_offenses'), ('vehicle_related'), ('firearms')) c(category) CROSS JOIN range(1, 13) r(m)),
counts AS (
  SELECT category, month(ts) AS m, sum(CASE WHEN y = 2020 THEN 1 END)::BIGINT AS "2020", sum(CASE WHEN y = 2021 THEN 1 END)::BIGINT AS "2021",
    sum(CASE WHEN y = 2022 THEN 1 END)::BIGINT AS "2022", sum(CASE WHEN y = 2023 THEN 1 END)::BIGINT AS "2023",
    sum(CASE WHEN y = 2024 THEN 1 END)::BIGINT AS "2024", sum(CASE WHEN y = 2025 THEN 1 END)::BIGINT AS "2025"
  FROM tagged_rows GROUP BY ALL
),
inc_anch AS (SELECT category, CAST(max(incident_date) AS DATE) AS a FROM inc_tagged GROUP BY ALL),
inc_win AS (
  SELECT c.category, coalesce(inc_anch.a - 7, DATE '2025-12-01' - 7) AS first_day,
         coalesce(inc_anch.a, DATE '2025-12-01') AS last_day,
         CAST(coalesce(inc_anch.a - 7, DATE '2025-12-01' - 7) AS TIMESTAMP) AS ws,
         coalesce(CAST(inc_anch.a AS TIMESTAMP), TIMESTAMP '2025-12-01 23:59:59') AS wl,
         coalesce(CAST(inc_anch.a AS TIMESTAMP), TIMESTAMP '2025-12-01 23:59:59') AS ep
  FROM (VALUES ('violent_crimes'), ('property_crimes'), ('drug_offenses'), ('vehicle_related'), ('firearms')) c(category) LEFT JOIN inc_anch ON inc_anch.category = c.category
),
inc_rows AS (
  SELECT t.* EXCLUDE (latitude, longitude), CASE WHEN regexp_full_match(regexp_replace(t.latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(t.latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(regexp_replace(t.longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(t.longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
         round_even((epoch_us(w.ep) - epoch_us(t.incident_datetime)) / 1e6 / 86400.0 * 10, 0) / 10 + 0.0
           AS days_ago
  FROM inc_tagged t JOIN inc_win w ON w.category = t.category
  WHERE t.incident_date >= w.ws AND t.incident_date <= w.wl
    AND CASE WHEN regexp_full_match(regexp_replace(t.latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(t.latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(t.longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(t.longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL
),
inc_cap AS (
  SELECT 'incidents' AS feed, w.category AS category,
         format('{:,}', (SELECT count(*) FROM inc_rows r WHERE r.category = w.category)) AS count_label,
         CASE WHEN year(w.first_day) = year(w.last_day) AND month(w.first_day) = month(w.last_day) THEN ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(w.first_day)] || ' ' || day(w.first_day) || '-' || day(w.last_day) || ', ' || year(w.last_day) ELSE ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(w.first_day)] || ' ' || day(w.first_day) || ' - ' || ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(w.last_day)] || ' ' || day(w.last_day) || ', ' || year(w.last_day) END AS date_label, 'Showing {count} incidents from {date_range}.' AS template
  FROM inc_win w
),
per_p AS (SELECT DISTINCT ON (record_id) * FROM permits),
per_ev AS (
  SELECT 'issued' AS category, issued_date AS event_datetime, * FROM per_p WHERE issued_date IS NOT NULL
  UNION ALL
  SELECT 'completed', completed_date, * FROM per_p WHERE completed_date IS NOT NULL
),
per_anch AS (SELECT category, CAST(max(event_datetime) AS DATE) AS a FROM per_ev GROUP BY ALL),
per_win AS (
  SELECT c.category, coalesce(per_anch.a - 7, DATE '2025-12-01' - 7) AS first_day,
         coalesce(per_anch.a, DATE '2025-12-01') AS last_day
  FROM (VALUES ('issued'), ('completed')) c(category) LEFT JOIN per_anch ON per_anch.category = c.category
),
per_rows AS (
  SELECT per_ev.*, struct_extract(location, 'coordinates')[2] AS latitude,
         struct_extract(location, 'coordinates')[1] AS longitude
  FROM per_ev JOIN per_win w ON w.category = per_ev.category
  WHERE per_ev.event_datetime >= CAST(w.first_day AS TIMESTAMP) AND per_ev.event_datetime <= CAST(w.last_day AS TIMESTAMP)
    AND struct_extract(location, 'coordinates')[2] IS NOT NULL
    AND struct_extract(location, 'coordinates')[1] IS NOT NULL
),
per_cap AS (
  SELECT 'permits' AS feed, w.category AS category,
         format('{:,}', (SELECT count(*) FROM per_rows r WHERE r.category = w.category)) AS count_label,
         CASE WHEN year(w.first_day) = year(w.last_day) AND month(w.first_day) = month(w.last_day) THEN ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(w.first_day)] || ' ' || day(w.first_day) || '-' || day(w.last_day) || ', ' || year(w.last_day) ELSE ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(w.first_day)] || ' ' || day(w.first_day) || ' - ' || ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(w.last_day)] || ' ' || day(w.last_day) || ', ' || year(w.last_day) END AS date_label, 'Showing {count} permits from {date_range}.' AS template
  FROM per_win w
),
bus_b AS (
  SELECT DISTINCT ON (ttxid) * FROM businesses
  WHERE location_start_date IS NOT NULL AND city IN ('San Francisco', 'San Fran', 'SF',
        'San Francisceo', 'San Franciscce', 'San Francicsco', 'Santo Francisco')
),
bus_anch AS (
  SELECT coalesce(CASE WHEN CAST(max(location_start_date) AS DATE) > DATE '2025-12-01'
                       THEN DATE '2025-12-01' ELSE CAST(max(location_start_date) AS DATE) END,
                  DATE '2025-12-01') AS a
  FROM bus_b
),
bus_win AS (SELECT 'openings' AS category, a - 7 AS first_day, a AS last_day FROM bus_anch),
bus_rows AS (
  SELECT bus_b.*, struct_extract(location, 'coordinates')[2] AS latitude,
         struct_extract(location, 'coordinates')[1] AS longitude,
         CASE WHEN CAST(dba_start_date AS DATE) = CAST(location_start_date AS DATE) THEN 'New Business'
              WHEN CAST(dba_start_date AS DATE) < CAST(location_start_date AS DATE) THEN 'Business Relocation'
              ELSE 'Unknown' END AS activity_type
  FROM bus_b, bus_win
  WHERE location_start_date >= CAST(bus_win.first_day AS TIMESTAMP)
    AND location_start_date <= CAST(bus_win.last_day AS TIMESTAMP)
    AND struct_extract(location, 'coordinates')[2] IS NOT NULL
    AND struct_extract(location, 'coordinates')[1] IS NOT NULL
),
bus_cap AS (
  SELECT 'businesses' AS feed, w.category AS category,
         format('{:,}', (SELECT count(*) FROM bus_rows r WHERE TRUE)) AS count_label,
         CASE WHEN year(w.first_day) = year(w.last_day) AND month(w.first_day) = month(w.last_day) THEN ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(w.first_day)] || ' ' || day(w.first_day) || '-' || day(w.last_day) || ', ' || year(w.last_day) ELSE ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(w.first_day)] || ' ' || day(w.first_day) || ' - ' || ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(w.last_day)] || ' ' || day(w.last_day) || ', ' || year(w.last_day) END AS date_label, 'Showing {count} new businesses from {date_range}.' AS template
  FROM bus_win w
),
caps AS (
  SELECT * FROM req_cap
  UNION ALL SELECT * FROM inc_cap
  UNION ALL SELECT * FROM per_cap
  UNION ALL SELECT * FROM bus_cap
)
SELECT feed, category, count_label, date_label,
       replace(replace(replace(template, '{count}', count_label), '{date_range}', date_label), '{date}', date_label) AS caption,
       'Data updated on ' || ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(DATE '2025-12-01')] || ' ' || day(DATE '2025-12-01') || ', ' || year(DATE '2025-12-01') AS note
FROM caps
WHERE count_label <> '0'
