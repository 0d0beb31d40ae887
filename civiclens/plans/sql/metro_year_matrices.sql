-- Month by year matrices of the home metro's four metric values since 2020.
WITH newest AS (SELECT * FROM metro_inventory WHERE snapshot = (SELECT max(snapshot) FROM metro_inventory)),
dated AS (SELECT *, CASE WHEN regexp_full_match(month_date_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(substring(month_date_yyyymm, 1, 4) AS INT), CAST(substring(month_date_yyyymm, 5, 2) AS INT), 1) END AS date FROM newest),
valid AS (SELECT * FROM dated WHERE date IS NOT NULL AND cbsa_code IS NOT NULL),
long AS (
  SELECT cbsa_code, date, metric, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (SELECT cbsa_code, date, median_listing_price, median_listing_price_per_square_foot, active_listing_count, median_days_on_market FROM valid)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (median_listing_price, median_listing_price_per_square_foot, active_listing_count, median_days_on_market))
),
cells AS (
  SELECT metric, month(date) AS m, max(CASE WHEN year(date) = 2020 THEN value END) AS "2020", max(CASE WHEN year(date) = 2021 THEN value END) AS "2021", max(CASE WHEN year(date) = 2022 THEN value END) AS "2022", max(CASE WHEN year(date) = 2023 THEN value END) AS "2023", max(CASE WHEN year(date) = 2024 THEN value END) AS "2024", max(CASE WHEN year(date) = 2025 THEN value END) AS "2025"
  FROM long WHERE cbsa_code = 41860 AND date >= DATE '2020-01-01' GROUP BY ALL
),
spine AS (SELECT metric, m FROM (VALUES ('median_listing_price'), ('median_listing_price_per_square_foot'), ('active_listing_count'), ('median_days_on_market')) v(metric) CROSS JOIN range(1, 13) r(m))
SELECT s.metric, s.m::INT AS month_num, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][s.m] AS month,
       c."2020", c."2021", c."2022", c."2023", c."2024", c."2025"
FROM spine s LEFT JOIN cells c ON c.metric = s.metric AND c.m = s.m
