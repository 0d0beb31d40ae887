-- Home-city business registrations per month; a future anchor is clamped to the report date.
WITH b AS (
  SELECT DISTINCT ON (ttxid) * FROM businesses
  WHERE dba_start_date IS NOT NULL AND city IN ('San Francisco', 'San Fran', 'SF', 'San Francisceo',
        'San Franciscce', 'San Francicsco', 'Santo Francisco')
),
anchor AS (
  SELECT CASE WHEN CAST(max(dba_start_date) AS DATE) > DATE '2025-12-01' THEN DATE '2025-12-01'
              ELSE CAST(max(dba_start_date) AS DATE) END AS a
  FROM b
),
win AS (SELECT coalesce(CAST(date_trunc('month', a) AS DATE) - 1, CASE WHEN day(DATE '2025-12-01') <= 5 THEN last_day(DATE '2025-12-01' - INTERVAL 2 MONTH)
              ELSE last_day(DATE '2025-12-01' - INTERVAL 1 MONTH) END) AS e FROM anchor),
tagged_rows AS (
  SELECT 'openings' AS category, dba_start_date AS ts, year(dba_start_date) AS y FROM b, win
  WHERE dba_start_date >= TIMESTAMP '2020-01-01' AND dba_start_date < CAST(win.e + 1 AS TIMESTAMP)
),
spine AS (SELECT category, m FROM (VALUES ('openings')) c(category) CROSS JOIN range(1, 13) r(m)),
counts AS (
  SELECT category, month(ts) AS m, sum(CASE WHEN y = 2020 THEN 1 END)::BIGINT AS "2020", sum(CASE WHEN y = 2021 THEN 1 END)::BIGINT AS "2021",
    sum(CASE WHEN y = 2022 THEN 1 END)::BIGINT AS "2022", sum(CASE WHEN y = 2023 THEN 1 END)::BIGINT AS "2023",
    sum(CASE WHEN y = 2024 THEN 1 END)::BIGINT AS "2024", sum(CASE WHEN y = 2025 THEN 1 END)::BIGINT AS "2025"
  FROM tagged_rows GROUP BY ALL
)
SELECT s.category, s.m::INT AS month_num, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][s.m] AS month,
       c."2020", c."2021", c."2022", c."2023", c."2024", c."2025"
FROM spine s LEFT JOIN counts c ON c.category = s.category AND c.m = s.m
