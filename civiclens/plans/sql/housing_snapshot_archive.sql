-- Rows, valid months and newest month of every archived housing version.
SELECT 'metro_inventory' AS source, snapshot, count(*) AS rows,
       count(DISTINCT CASE WHEN CASE WHEN regexp_full_match(month_date_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(substring(month_date_yyyymm, 1, 4) AS INT), CAST(substring(month_date_yyyymm, 5, 2) AS INT), 1) END IS NOT NULL THEN month_date_yyyymm END) AS months,
       max(CASE WHEN regexp_full_match(month_date_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(substring(month_date_yyyymm, 1, 4) AS INT), CAST(substring(month_date_yyyymm, 5, 2) AS INT), 1) END) AS newest_month
FROM metro_inventory GROUP BY ALL
UNION ALL
SELECT 'county_inventory', snapshot, count(*),
       count(DISTINCT CASE WHEN CASE WHEN regexp_full_match(month_date_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(substring(month_date_yyyymm, 1, 4) AS INT), CAST(substring(month_date_yyyymm, 5, 2) AS INT), 1) END IS NOT NULL THEN month_date_yyyymm END), max(CASE WHEN regexp_full_match(month_date_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(substring(month_date_yyyymm, 1, 4) AS INT), CAST(substring(month_date_yyyymm, 5, 2) AS INT), 1) END)
FROM county_inventory GROUP BY ALL
