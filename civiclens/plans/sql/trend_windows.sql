-- Anchor, first and last included day of each trend source.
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
inc AS (SELECT DISTINCT ON (row_id) * FROM incidents),
b AS (
  SELECT * FROM businesses
  WHERE dba_start_date IS NOT NULL AND city IN ('San Francisco', 'San Fran', 'SF', 'San Francisceo',
        'San Franciscce', 'San Francicsco', 'Santo Francisco')
),
anchors AS (
  SELECT 'service_requests' AS source, CAST(max(requested_datetime) AS DATE) AS anchor_date,
         DATE '2020-01-01' AS first_day FROM cur
  UNION ALL SELECT 'incidents', CAST(max(incident_date) AS DATE), DATE '2020-01-01' FROM inc
  UNION ALL SELECT 'permits', CAST(max(issued_date) AS DATE), DATE '2020-01-01' FROM permits
  UNION ALL SELECT 'businesses', least(CAST(max(dba_start_date) AS DATE), DATE '2025-12-01'),
         DATE '2020-01-01' FROM b
)
SELECT source, anchor_date, first_day,
       coalesce(CAST(date_trunc('month', anchor_date) AS DATE) - 1, CASE WHEN day(DATE '2025-12-01') <= 5 THEN last_day(DATE '2025-12-01' - INTERVAL 2 MONTH)
              ELSE last_day(DATE '2025-12-01' - INTERVAL 1 MONTH) END) AS last_day
FROM anchors
