-- Newest incident date and distinct rows of each crime group.
WITH inc AS (SELECT DISTINCT ON (row_id) * FROM incidents),
tagged AS (
  SELECT 'violent_crimes' AS category, * FROM inc
    WHERE incident_category IN ('Homicide', 'Robbery', 'Assault', 'Sex Offense')
  UNION ALL SELECT 'property_crimes', * FROM inc
    WHERE incident_category IN ('Burglary', 'Larceny Theft', 'Motor Vehicle Theft', 'Arson')
  UNION ALL SELECT 'drug_offenses', * FROM inc WHERE incident_category = 'Drug Offense'
  UNION ALL SELECT 'vehicle_related', * FROM inc
    WHERE incident_category IN ('Traffic Collision', 'Traffic Violation', 'Motor Vehicle Theft')
  UNION ALL SELECT 'firearms', * FROM inc
    WHERE incident_category IN ('Weapons Carrying Etc', 'Weapons Offense')
       OR incident_subcategory IN ('Robbery - Armed with Gun', 'Assault - Gun', 'Assault with a Gun',
                                   'Discharge of a Firearm', 'Illegal Discharge of a Firearm')
),
tagged_rows AS (SELECT category, incident_date AS ts, year(incident_date) AS y FROM tagged),
spine AS (SELECT category, m FROM (VALUES ('violent_crimes'), ('property_crimes'), ('drug_offenses'), ('vehicle_related'), ('firearms')) c(category) CROSS JOIN range(1, 13) r(m)),
counts AS (
  SELECT category, month(ts) AS m, sum(CASE WHEN y = 2020 THEN 1 END)::BIGINT AS "2020", sum(CASE WHEN y = 2021 THEN 1 END)::BIGINT AS "2021",
    sum(CASE WHEN y = 2022 THEN 1 END)::BIGINT AS "2022", sum(CASE WHEN y = 2023 THEN 1 END)::BIGINT AS "2023",
    sum(CASE WHEN y = 2024 THEN 1 END)::BIGINT AS "2024", sum(CASE WHEN y = 2025 THEN 1 END)::BIGINT AS "2025"
  FROM tagged_rows GROUP BY ALL
)
SELECT category, CAST(max(incident_date) AS DATE) AS anchor_date, count(*) AS group_rows
FROM tagged GROUP BY ALL
