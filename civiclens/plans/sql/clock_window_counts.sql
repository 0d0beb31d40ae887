-- Cases per service name in the last 24 hours, 7 days and calendar month before 2025-11-30 12:00.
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
c AS (
  SELECT service_name,
    count(*) FILTER (WHERE requested_datetime > TIMESTAMP '2025-11-30 12:00' - INTERVAL 24 HOUR
                       AND requested_datetime <= TIMESTAMP '2025-11-30 12:00') AS last_24h,
    count(*) FILTER (WHERE requested_datetime > TIMESTAMP '2025-11-30 12:00' - INTERVAL 7 DAY
                       AND requested_datetime <= TIMESTAMP '2025-11-30 12:00') AS last_7d,
    count(*) FILTER (WHERE requested_datetime >= TIMESTAMP '2025-11-01'
                       AND requested_datetime <= TIMESTAMP '2025-11-30 12:00') AS this_month
  FROM cur GROUP BY ALL
)
SELECT * FROM c WHERE last_24h + last_7d + this_month > 0
