-- Display columns of the permit map feed.
WITH p AS (SELECT DISTINCT ON (record_id) * FROM permits),
ev AS (
  SELECT 'issued' AS category, issued_date AS event_datetime, * FROM p WHERE issued_date IS NOT NULL
  UNION ALL
  SELECT 'completed', completed_date, * FROM p WHERE completed_date IS NOT NULL
),
anch AS (SELECT category, CAST(max(event_datetime) AS DATE) AS a FROM ev GROUP BY ALL),
win AS (
  SELECT c.category, coalesce(anch.a - 7, DATE '2025-12-01' - 7) AS first_day,
         coalesce(anch.a, DATE '2025-12-01') AS last_day
  FROM (VALUES ('issued'), ('completed')) c(category) LEFT JOIN anch ON anch.category = c.category
),
rows AS (
  SELECT ev.*, struct_extract(location, 'coordinates')[2] AS latitude,
         struct_extract(location, 'coordinates')[1] AS longitude
  FROM ev JOIN win w ON w.category = ev.category
  WHERE ev.event_datetime >= CAST(w.first_day AS TIMESTAMP) AND ev.event_datetime <= CAST(w.last_day AS TIMESTAMP)
    AND struct_extract(location, 'coordinates')[2] IS NOT NULL
    AND struct_extract(location, 'coordinates')[1] IS NOT NULL
)
SELECT category, record_id, latitude, longitude, coalesce(status, 'Unknown') AS status,
       CASE WHEN len(list_filter([street_number, street_name, street_suffix], lambda x: x IS NOT NULL AND x <> 'Not Available')) = 0 THEN 'Address Unknown' ELSE array_to_string(list_filter([street_number, street_name, street_suffix], lambda x: x IS NOT NULL AND x <> 'Not Available'), ' ') END AS address,
       CASE WHEN category = 'issued' THEN strftime(issued_date, '%B %d, %Y %I:%M %p') ELSE 'N/A' END AS issued_datetime,
       CASE WHEN category = 'issued' THEN 'Not completed' ELSE strftime(completed_date, '%B %d, %Y %I:%M %p') END
         AS completed_datetime,
       array_to_string(list_transform(regexp_extract_all(coalesce(neighborhoods_analysis_boundaries, 'N/A'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), '') AS neighborhood,
       coalesce(supervisor_district, 'N/A') AS district,
       coalesce(permit_type_definition, 'Unknown') AS permit_type_definition,
       CASE WHEN estimated_cost IS NULL THEN '0' WHEN regexp_full_match(estimated_cost, '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN format('{:,}', CAST(round_even(CAST(estimated_cost AS DOUBLE), 0) AS HUGEINT)) ELSE 'Unknown' END AS estimated_cost,
       coalesce(description, 'No description available') AS description
FROM rows
