-- Cases, closed cases and mean hours to close per service name and month.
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
SELECT service_name, CAST(date_trunc('month', requested_datetime) AS DATE) AS month,
       count(*) AS cases,
       count(*) FILTER (WHERE upper(regexp_replace(status_description, '^\s+|\s+$', '', 'g')) = 'CLOSED')
         AS closed,
       count(closed_date) AS with_close_time,
       avg(epoch_us(closed_date) - epoch_us(requested_datetime)) / 3.6e9 AS mean_hours_to_close
FROM cur WHERE requested_datetime IS NOT NULL GROUP BY ALL
