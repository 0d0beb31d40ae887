-- Permits issued and completed per month; both anchored on the newest issue date.
WITH p AS (SELECT DISTINCT ON (record_id) * FROM permits),
win AS (
  SELECT coalesce(CAST(date_trunc('month', CAST(max(issued_date) AS DATE)) AS DATE) - 1,
                  CASE WHEN day(DATE '2025-12-01') <= 5 THEN last_day(DATE '2025-12-01' - INTERVAL 2 MONTH)
              ELSE last_day(DATE '2025-12-01' - INTERVAL 1 MONTH) END) AS e
  FROM p
),
events AS (
  SELECT 'issued' AS category, issued_date AS ts FROM p
  UNION ALL SELECT 'completed', completed_date FROM p
),
tagged_rows AS (
  SELECT category, ts, year(ts) AS y FROM events, win
  WHERE ts >= TIMESTAMP '2020-01-01' AND ts <= CAST(win.e AS TIMESTAMP)
),
spine AS (SELECT category, m FROM (VALUES ('issued'), ('completed')) c(category) CROSS JOIN range(1, 13) r(m)),
counts AS (
  SELECT category, month(ts) AS m, sum(CASE WHEN y = 2020 THEN 1 END)::BIGINT AS "2020", sum(CASE WHEN y = 2021 THEN 1 END)::BIGINT AS "2021",
    sum(CASE WHEN y = 2022 THEN 1 END)::BIGINT AS "2022", sum(CASE WHEN y = 2023 THEN 1 END)::BIGINT AS "2023",
    sum(CASE WHEN y = 2024 THEN 1 END)::BIGINT AS "2024", sum(CASE WHEN y = 2025 THEN 1 END)::BIGINT AS "2025"
  FROM tagged_rows GROUP BY ALL
)
SELECT s.category, s.m::INT AS month_num, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][s.m] AS month,
       c."2020", c."2021", c."2022", c."2023", c."2024", c."2025"
FROM spine s LEFT JOIN counts c ON c.category = s.category AND c.m = s.m
