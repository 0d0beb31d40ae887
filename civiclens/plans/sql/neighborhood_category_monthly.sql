-- Monthly cases per neighborhood for the nine map categories.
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
)
SELECT category, neighborhoods_sffind_boundaries AS neighborhood,
       CAST(date_trunc('month', requested_datetime) AS DATE) AS month, count(*) AS cases
FROM tagged WHERE requested_datetime IS NOT NULL GROUP BY ALL
