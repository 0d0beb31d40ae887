-- Monthly events per category and neighborhood against the 24 months before.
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
inc AS (SELECT DISTINCT ON (row_id) * FROM incidents),
crimes AS (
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
facts AS (
  SELECT category, neighborhoods_sffind_boundaries AS place, requested_datetime AS day FROM tagged
  UNION ALL SELECT category, analysis_neighborhood, incident_date FROM crimes
),
counts AS (
  SELECT category, nullif(array_to_string(list_transform(regexp_extract_all(regexp_replace(place, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), '') AS neighborhood,
         date_trunc('month', day) AS month, count(*) AS events
  FROM facts WHERE day >= TIMESTAMP '2019-01-01' AND day < TIMESTAMP '2025-12-01'
  GROUP BY ALL
),
series AS (
  SELECT s.category, s.neighborhood, m.month, coalesce(c.events, 0) AS events
  FROM (SELECT DISTINCT category, neighborhood FROM counts) s
  CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH)) AS month) m
  LEFT JOIN counts c ON c.category = s.category AND c.neighborhood IS NOT DISTINCT FROM s.neighborhood AND c.month = m.month
),
compared AS (
  SELECT *, avg(events) OVER w AS usual, CASE WHEN min(events) OVER w = max(events) OVER w THEN 0 ELSE stddev_pop(events) OVER w END AS spread
  FROM series WINDOW w AS (PARTITION BY category, neighborhood ORDER BY month ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT category, neighborhood, CAST(month AS DATE) AS month, events, usual, spread,
       CASE WHEN spread > 0 THEN (events - usual) / spread END AS score
FROM compared WHERE month >= TIMESTAMP '2021-01-01'
