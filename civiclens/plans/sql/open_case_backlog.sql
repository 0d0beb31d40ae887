-- Open 311 cases and their mean age at the end of every month, per service name.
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
months AS (
  SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH AS until
  FROM (SELECT unnest(generate_series(TIMESTAMP '2020-01-01',
    (SELECT date_trunc('month', max(requested_datetime)) - INTERVAL 1 MONTH FROM cur), INTERVAL 1 MONTH)) AS m)
)
SELECT service_name, month, count(*) AS open_cases,
       avg(epoch(until - requested_datetime) / 86400.0) AS mean_age_days
FROM cur JOIN months ON requested_datetime < until AND (closed_date IS NULL OR closed_date >= until)
  AND (closed_date IS NULL OR closed_date >= requested_datetime)
GROUP BY ALL
