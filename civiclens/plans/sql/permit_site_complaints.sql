-- 311 cases within 100 metres of each building site, during its work and as long before.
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
cases AS (
  SELECT *, coalesce(service_name = 'Noise' AND agency_responsible IN
    ('Noise Report', 'Entertainment Commission', 'DPH Environmental Health - Noise'), false) AS noise
  FROM (
    SELECT requested_datetime AS asked, service_name, agency_responsible,
           CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(regexp_replace(long, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(long, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon
    FROM cur WHERE requested_datetime IS NOT NULL)
  WHERE abs(lat) <= 90 AND abs(lon) <= 180
),
sites AS (
  SELECT * FROM (
    SELECT record_id, issued_date AS s, coalesce(completed_date, TIMESTAMP '2025-12-01') AS e,
           struct_extract(location, 'coordinates')[2] AS lat, struct_extract(location, 'coordinates')[1] AS lon
    FROM (SELECT DISTINCT ON (record_id) * FROM permits))
  WHERE e > s AND abs(lat) <= 90 AND abs(lon) <= 180
),
near AS (
  SELECT record_id, s, e, asked, noise
  FROM sites p JOIN cases c ON c.lat BETWEEN p.lat - 0.001 AND p.lat + 0.001
    AND 2 * 6371000 * asin(sqrt(pow(sin(radians(c.lat - p.lat) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - p.lon) / 2), 2))) <= 100
)
SELECT p.record_id, count(*) FILTER (asked >= p.s - (p.e - p.s) AND asked < p.s) AS cases_before,
       count(*) FILTER (asked >= p.s AND asked < p.e) AS cases_during,
       count(*) FILTER (noise AND asked >= p.s - (p.e - p.s) AND asked < p.s) AS noise_before,
       count(*) FILTER (noise AND asked >= p.s AND asked < p.e) AS noise_during
FROM sites p LEFT JOIN near n ON n.record_id = p.record_id
GROUP BY p.record_id
