-- 311 cases closed within the response times quoted for their category, per category and month.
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
quoted AS (
  SELECT * FROM (VALUES ('street_cleaning', 21, false), ('graffiti', 20, false), ('tree_maintenance', 90, false),
    ('abandoned_vehicles', 5, true), ('sewage_backups', 1, true), ('street_sidewalk_defects', 3, true)) q(category, days, business)
),
-- The days after each date, business days numbered by counting them.
dates AS (SELECT DISTINCT CAST(requested_datetime AS DATE) AS d FROM cur WHERE requested_datetime IS NOT NULL),
workdays AS (
  SELECT d, d + k::INT AS due, row_number() OVER (PARTITION BY d ORDER BY k) AS n
  FROM dates CROSS JOIN range(1, 12) r(k) WHERE isodow(d + k::INT) <= 5
),
due AS (
  SELECT t.category, requested_datetime, CAST(closed_date AS DATE) AS closed,
         CASE WHEN business THEN w.due ELSE CAST(requested_datetime AS DATE) + days END AS due
  FROM tagged t JOIN quoted q ON q.category = t.category
  LEFT JOIN workdays w ON business AND w.d = CAST(requested_datetime AS DATE) AND w.n = q.days
  WHERE requested_datetime IS NOT NULL
)
SELECT category, CAST(date_trunc('month', requested_datetime) AS DATE) AS month, count(*) AS cases,
       count(*) FILTER (closed <= due) AS on_time, count(*) FILTER (closed > due) AS late,
       count(*) FILTER (closed IS NULL) AS unanswered, count(*) FILTER (closed <= due) / count(*) AS on_time_share
FROM due WHERE due < (SELECT CAST(max(requested_datetime) AS DATE) FROM cur)
GROUP BY ALL
