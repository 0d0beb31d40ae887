-- News-style date and time of every current case.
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
SELECT service_request_id,
       ['Jan.','Feb.','March','April','May','June','July','Aug.','Sept.','Oct.','Nov.','Dec.'][month(requested_datetime)] || ' ' || day(requested_datetime) || ', ' || year(requested_datetime) || ', ' || (CASE WHEN hour(requested_datetime) = 0 AND minute(requested_datetime) = 0 THEN 'midnight' WHEN hour(requested_datetime) = 12 AND minute(requested_datetime) = 0 THEN 'noon' ELSE CAST(CASE WHEN hour(requested_datetime) % 12 = 0 THEN 12 ELSE hour(requested_datetime) % 12 END AS VARCHAR) || CASE WHEN minute(requested_datetime) = 0 THEN '' ELSE ':' || lpad(CAST(minute(requested_datetime) AS VARCHAR), 2, '0') END || CASE WHEN hour(requested_datetime) < 12 THEN ' a.m.' ELSE ' p.m.' END END) AS time_label
FROM cur
