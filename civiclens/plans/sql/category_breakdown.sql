-- Cases by each descriptive dimension and stored value.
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
)
SELECT 'service_name' AS dimension, service_name AS value, count(*) AS cases FROM cur GROUP BY ALL
UNION ALL SELECT 'source', source, count(*) FROM cur GROUP BY ALL
UNION ALL SELECT 'agency_responsible', agency_responsible, count(*) FROM cur GROUP BY ALL
UNION ALL SELECT 'police_district', police_district, count(*) FROM cur GROUP BY ALL
UNION ALL SELECT 'supervisor_district', supervisor_district, count(*) FROM cur GROUP BY ALL
