-- Home-city locations still open one to five years after they started, per start year and type.
WITH b AS (
  SELECT * FROM (SELECT DISTINCT ON (ttxid) * FROM businesses)
  WHERE location_start_date IS NOT NULL
    AND city IN ('San Francisco', 'San Fran', 'SF', 'San Francisceo', 'San Franciscce', 'San Francicsco', 'Santo Francisco')
)
SELECT CAST(year(location_start_date) AS INT) AS start_year, naic_code_description AS business_type, CAST(n AS INT) AS years,
       count(*) AS locations,
       count(*) FILTER (location_end_date IS NULL OR location_end_date >= location_start_date + to_years(n::INT)) AS open_locations,
       count(*) FILTER (location_end_date IS NULL OR location_end_date >= location_start_date + to_years(n::INT)) / count(*) AS open_share
FROM b CROSS JOIN range(1, 6) r(n)
WHERE make_date(year(location_start_date) + n + 1, 1, 1) <= DATE '2025-12-01'
GROUP BY ALL
