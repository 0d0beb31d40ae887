-- Requests, incidents, issued permits and business starts per neighborhood and month.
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
facts AS (
  SELECT 'r' AS kind, neighborhoods_sffind_boundaries AS place, requested_datetime AS day FROM cur
  UNION ALL SELECT 'i', analysis_neighborhood, incident_date FROM (SELECT DISTINCT ON (row_id) * FROM incidents)
  UNION ALL SELECT 'p', neighborhoods_analysis_boundaries, issued_date FROM (SELECT DISTINCT ON (record_id) * FROM permits)
  UNION ALL SELECT 'b', neighborhoods_analysis_boundaries, location_start_date FROM (SELECT DISTINCT ON (ttxid) * FROM businesses)
  WHERE city IN ('San Francisco', 'San Fran', 'SF', 'San Francisceo', 'San Franciscce', 'San Francicsco', 'Santo Francisco')
)
SELECT nullif(array_to_string(list_transform(regexp_extract_all(regexp_replace(place, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), '') AS neighborhood,
       CAST(date_trunc('month', day) AS DATE) AS month, count(*) FILTER (kind = 'r') AS requests,
       count(*) FILTER (kind = 'i') AS incidents, count(*) FILTER (kind = 'p') AS permits_issued,
       count(*) FILTER (kind = 'b') AS business_starts
FROM facts WHERE day >= TIMESTAMP '2020-01-01' AND day < TIMESTAMP '2025-12-01'
GROUP BY 1, 2
