-- Cases and incident rows by the first reason their coordinates cannot be plotted.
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
pairs AS (
  SELECT 'service_requests' AS source, lat AS a, long AS b FROM cur
  UNION ALL
  SELECT 'incidents', latitude, longitude FROM (SELECT DISTINCT ON (row_id) * FROM incidents)
)
SELECT source,
       CASE WHEN a IS NULL OR b IS NULL THEN 'missing'
            WHEN regexp_replace(a, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(b, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
            WHEN NOT regexp_full_match(regexp_replace(a, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') OR NOT regexp_full_match(regexp_replace(b, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'not_numeric'
            WHEN CAST(regexp_replace(a, '^\s+|\s+$', '', 'g') AS DOUBLE) = 0 OR CAST(regexp_replace(b, '^\s+|\s+$', '', 'g') AS DOUBLE) = 0 THEN 'zero'
            ELSE 'valid' END AS reason,
       count(*) AS rows
FROM pairs GROUP BY ALL
