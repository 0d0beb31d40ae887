-- News-style date range of each crime group's feed window.
WITH inc AS (SELECT DISTINCT ON (row_id) * FROM incidents),
tagged AS (
  SELECT 'violent_crimes' AS category, * FROM inc
    WHERE incident_category IN ('Homicide', 'Robbery', 'Assault', 'Sex Offense')
  UNION ALL SELECT 'property_crimes', * FROM inc
    WHERE incident_category IN ('Burglary', 'Larceny Theft', 'Motor Vehicle Theft', 'Arson')
  UNION ALL SELECT 'drug_offenses', * FROM inc WHERE incident_category = 'Drug Offense'
  UNION ALL SELECT 'vehicle_related', * FROM inc
    WHERE incident_category IN ('Traffic Collision', 'Traffic Violation', 'Motor Vehicle Theft')
  UNION ALL SELECT 'firearms', * FROM inc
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
anch AS (SELECT category, CAST(max(incident_date) AS DATE) AS a FROM tagged GROUP BY ALL),
win AS (
  SELECT c.category, coalesce(anch.a - 7, DATE '2025-12-01' - 7) AS first_day,
         coalesce(anch.a, DATE '2025-12-01') AS last_day,
         CAST(coalesce(anch.a - 7, DATE '2025-12-01' - 7) AS TIMESTAMP) AS ws,
         coalesce(CAST(anch.a AS TIMESTAMP), TIMESTAMP '2025-12-01 23:59:59') AS wl,
         coalesce(CAST(anch.a AS TIMESTAMP), TIMESTAMP '2025-12-01 23:59:59') AS ep
  FROM (VALUES ('violent_crimes'), ('property_crimes'), ('drug_offenses'), ('vehicle_related'), ('firearms')) c(category) LEFT JOIN anch ON anch.category = c.category
),
rows AS (
  SELECT t.* EXCLUDE (latitude, longitude), CASE WHEN regexp_full_match(regexp_replace(t.latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(t.latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(regexp_replace(t.longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(t.longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
         round_even((epoch_us(w.ep) - epoch_us(t.incident_datetime)) / 1e6 / 86400.0 * 10, 0) / 10 + 0.0
           AS days_ago
  FROM tagged t JOIN win w ON w.category = t.category
  WHERE t.incident_date >= w.ws AND t.incident_date <= w.wl
    AND CASE WHEN regexp_full_match(regexp_replace(t.latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(t.latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(t.longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(t.longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL
)
SELECT category, CASE WHEN year(first_day) = year(last_day) AND month(first_day) = month(last_day) THEN ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(first_day)] || ' ' || day(first_day) || '-' || day(last_day) || ', ' || year(last_day) ELSE ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(first_day)] || ' ' || day(first_day) || ' - ' || ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(last_day)] || ' ' || day(last_day) || ', ' || year(last_day) END AS range_label FROM win
