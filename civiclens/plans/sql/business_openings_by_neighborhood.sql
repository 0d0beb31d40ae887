-- Monthly home-city openings and relocations per neighborhood and business type.
WITH b AS (
  SELECT DISTINCT ON (ttxid) * FROM businesses
  WHERE location_start_date IS NOT NULL AND city IN ('San Francisco', 'San Fran', 'SF',
        'San Francisceo', 'San Franciscce', 'San Francicsco', 'Santo Francisco')
)
SELECT neighborhoods_analysis_boundaries AS neighborhood, naic_code_description AS business_type,
       CASE WHEN CAST(dba_start_date AS DATE) = CAST(location_start_date AS DATE) THEN 'New Business'
            WHEN CAST(dba_start_date AS DATE) < CAST(location_start_date AS DATE) THEN 'Business Relocation'
            ELSE 'Unknown' END AS activity_type,
       CAST(date_trunc('month', location_start_date) AS DATE) AS month, count(*) AS locations
FROM b GROUP BY ALL
