-- 311 trend matrix for every service name: 2020-01-01 through midnight of the last complete month's end.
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
win AS (
  SELECT coalesce(CAST(date_trunc('month', CAST(max(requested_datetime) AS DATE)) AS DATE) - 1,
                  CASE WHEN day(DATE '2025-12-01') <= 5 THEN last_day(DATE '2025-12-01' - INTERVAL 2 MONTH)
              ELSE last_day(DATE '2025-12-01' - INTERVAL 1 MONTH) END) AS e
  FROM cur
),
rows AS (
  SELECT cur.* FROM cur, win
  WHERE requested_datetime >= TIMESTAMP '2020-01-01' AND requested_datetime <= CAST(win.e AS TIMESTAMP)
),
tagged_rows AS (SELECT service_name, requested_datetime AS ts, year(requested_datetime) AS y FROM rows),
spine AS (SELECT service_name, m FROM (SELECT DISTINCT service_name FROM rows) CROSS JOIN range(1, 13) r(m)),
counts AS (
  SELECT service_name, month(ts) AS m, sum(CASE WHEN y = 2020 THEN 1 END)::BIGINT AS "2020", sum(CASE WHEN y = 2021 THEN 1 END)::BIGINT AS "2021",
    sum(CASE WHEN y = 2022 THEN 1 END)::BIGINT AS "2022", sum(CASE WHEN y = 2023 THEN 1 END)::BIGINT AS "2023",
    sum(CASE WHEN y = 2024 THEN 1 END)::BIGINT AS "2024", sum(CASE WHEN y = 2025 THEN 1 END)::BIGINT AS "2025"
  FROM tagged_rows GROUP BY ALL
)
SELECT s.service_name, s.m::INT AS month_num, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][s.m] AS month,
       c."2020", c."2021", c."2022", c."2023", c."2024", c."2025"
FROM spine s LEFT JOIN counts c ON c.service_name = s.service_name AND c.m = s.m
