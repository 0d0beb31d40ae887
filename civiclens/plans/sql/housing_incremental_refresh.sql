-- Snapshot used and rows written per housing source after the refresh.
WITH newest AS (SELECT * FROM metro_inventory WHERE snapshot = (SELECT max(snapshot) FROM metro_inventory)),
dated AS (SELECT *, CASE WHEN regexp_full_match(month_date_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(substring(month_date_yyyymm, 1, 4) AS INT), CAST(substring(month_date_yyyymm, 5, 2) AS INT), 1) END AS date FROM newest),
valid AS (SELECT * FROM dated WHERE date IS NOT NULL AND cbsa_code IS NOT NULL),
long AS (
  SELECT cbsa_code, date, metric, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (SELECT cbsa_code, date, median_listing_price, median_listing_price_per_square_foot, active_listing_count, median_days_on_market FROM valid)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (median_listing_price, median_listing_price_per_square_foot, active_listing_count, median_days_on_market))
),
metro_out AS (
SELECT metric, date, value,
       avg(value) OVER (PARTITION BY cbsa_code, metric ORDER BY date
                        ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS value_rolling_12m
FROM long WHERE cbsa_code = 41860
),
c_newest AS (SELECT * FROM county_inventory WHERE snapshot = (SELECT max(snapshot) FROM county_inventory)),
c_rows AS (
  SELECT county_fips, lower(regexp_replace(county_name, '^\s+|\s+$', '', 'g')) AS county_key, CASE WHEN regexp_full_match(month_date_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(substring(month_date_yyyymm, 1, 4) AS INT), CAST(substring(month_date_yyyymm, 5, 2) AS INT), 1) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(median_listing_price_per_square_foot, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(median_listing_price_per_square_foot, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price_per_sqft,
         CASE WHEN regexp_full_match(regexp_replace(median_listing_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(median_listing_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS median_price
  FROM c_newest
),
c_kept AS (
  SELECT * FROM c_rows
  WHERE date IS NOT NULL AND date >= DATE '2019-01-01'
    AND (price_per_sqft IS NOT NULL OR median_price IS NOT NULL)
),
county_out AS (
SELECT date, array_to_string(list_transform(regexp_extract_all(split_part(county_key, ',', 1), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), '') || ' County' AS county, price_per_sqft, median_price
FROM c_kept
WHERE county_key IN ('alameda, ca', 'contra costa, ca', 'marin, ca', 'napa, ca', 'san francisco, ca',
                     'san mateo, ca', 'santa clara, ca', 'solano, ca', 'sonoma, ca')
)
SELECT 'metro_inventory' AS source, (SELECT max(snapshot) FROM metro_inventory) AS snapshot,
       (SELECT count(*) FROM metro_out) AS rows_written
UNION ALL
SELECT 'county_inventory', (SELECT max(snapshot) FROM county_inventory),
       (SELECT count(*) FROM county_out)
