-- Incident trend matrix: five crime groups, last five calendar years, complete months.
WITH inc AS (SELECT DISTINCT ON (row_id) * FROM incidents),
win AS (
  SELECT coalesce(CAST(date_trunc('month', CAST(max(incident_date) AS DATE)) AS DATE) - 1,
                  CASE WHEN day(DATE '2025-12-01') <= 5 THEN last_day(DATE '2025-12-01' - INTERVAL 2 MONTH)
              ELSE last_day(DATE '2025-12-01' - INTERVAL 1 MONTH) END) AS e
  FROM inc
),
inc_w AS (
  SELECT inc.* FROM inc, win
  WHERE incident_date >= TIMESTAMP '2020-01-01' AND incident_date <= CAST(win.e AS TIMESTAMP)
),
tagged AS (
  SELECT 'violent_crimes' AS category, * FROM inc_w
    WHERE incident_category IN ('Homicide', 'Robbery', 'Assault', 'Sex Offense')
  UNION ALL SELECT 'property_crimes', * FROM inc_w
    WHERE incident_category IN ('Burglary', 'Larceny Theft', 'Motor Vehicle Theft', 'Arson')
  UNION ALL SELECT 'drug_offenses', * FROM inc_w WHERE incident_category = 'Drug Offense'
  UNION ALL SELECT 'vehicle_related', * FROM inc_w
    WHERE incident_category IN ('Traffic Collision', 'Traffic Violation', 'Motor Vehicle Theft')
  UNION ALL SELECT 'firearms', * FROM inc_w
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
SELECT s.category, s.m::INT AS month_num, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][s.m] AS month,
       c."2020", c."2021", c."2022", c."2023", c."2024", c."2025"
FROM spine s LEFT JOIN counts c ON c.category = s.category AND c.m = s.m
