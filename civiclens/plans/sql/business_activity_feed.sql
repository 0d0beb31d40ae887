-- Display columns of the business openings map feed.
WITH b AS (
  SELECT DISTINCT ON (ttxid) * FROM businesses
  WHERE location_start_date IS NOT NULL AND city IN ('San Francisco', 'San Fran', 'SF',
        'San Francisceo', 'San Franciscce', 'San Francicsco', 'Santo Francisco')
),
anch AS (
  SELECT coalesce(CASE WHEN CAST(max(location_start_date) AS DATE) > DATE '2025-12-01'
                       THEN DATE '2025-12-01' ELSE CAST(max(location_start_date) AS DATE) END,
                  DATE '2025-12-01') AS a
  FROM b
),
win AS (SELECT 'openings' AS category, a - 7 AS first_day, a AS last_day FROM anch),
rows AS (
  SELECT b.*, struct_extract(location, 'coordinates')[2] AS latitude,
         struct_extract(location, 'coordinates')[1] AS longitude,
         CASE WHEN CAST(dba_start_date AS DATE) = CAST(location_start_date AS DATE) THEN 'New Business'
              WHEN CAST(dba_start_date AS DATE) < CAST(location_start_date AS DATE) THEN 'Business Relocation'
              ELSE 'Unknown' END AS activity_type
  FROM b, win
  WHERE location_start_date >= CAST(win.first_day AS TIMESTAMP)
    AND location_start_date <= CAST(win.last_day AS TIMESTAMP)
    AND struct_extract(location, 'coordinates')[2] IS NOT NULL
    AND struct_extract(location, 'coordinates')[1] IS NOT NULL
)
SELECT ttxid, latitude, longitude, coalesce(dba_name, 'Unknown Business') AS dba_name,
       coalesce(full_business_address, 'Address Unknown') AS address,
       strftime(location_start_date, '%B %d, %Y') AS opened_datetime,
       array_to_string(list_transform(regexp_extract_all(coalesce(neighborhoods_analysis_boundaries, 'N/A'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), '') AS neighborhood,
       coalesce(supervisor_district, 'N/A') AS district,
       coalesce(naic_code_description, 'Unknown') AS business_type, activity_type
FROM rows
