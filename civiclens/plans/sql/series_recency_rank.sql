-- Years of each 311 trend series ranked newest first.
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
win AS (
  SELECT coalesce(CAST(date_trunc('month', CAST(max(requested_datetime) AS DATE)) AS DATE) - 1,
                  CASE WHEN day(DATE '2025-12-01') <= 5 THEN last_day(DATE '2025-12-01' - INTERVAL 2 MONTH)
              ELSE last_day(DATE '2025-12-01' - INTERVAL 1 MONTH) END) AS e
  FROM cur
),
rows AS (
  SELECT cur.* FROM cur, win
  WHERE requested_datetime >= TIMESTAMP '2020-01-01' AND requested_datetime <= CAST(win.e AS TIMESTAMP)
),
tagged AS (
  SELECT 'street_cleaning' AS category, * FROM rows WHERE service_name = 'Street and Sidewalk Cleaning'
  UNION ALL SELECT 'graffiti', * FROM rows WHERE service_name LIKE 'Graffiti%'
  UNION ALL SELECT 'encampments', * FROM rows WHERE service_name IN ('Encampment', 'Encampments')
  UNION ALL SELECT 'tree_maintenance', * FROM rows WHERE service_name = 'Tree Maintenance'
  UNION ALL SELECT 'abandoned_vehicles', * FROM rows
    WHERE service_subtype LIKE '%abandoned_vehicle%' OR service_name = 'Abandoned Vehicle'
),
years AS (SELECT DISTINCT category, year(requested_datetime)::INT AS year FROM tagged)
SELECT category, year, rnk AS rank, rnk = 0 AS is_newest, least(rnk, 5) AS slot
FROM (SELECT *, (dense_rank() OVER (PARTITION BY category ORDER BY year DESC) - 1)::INT AS rnk FROM years)
