-- Month by county matrix of each county panel measure.
WITH newest AS (SELECT * FROM county_inventory WHERE snapshot = (SELECT max(snapshot) FROM county_inventory)),
rows AS (
  SELECT county_fips, lower(regexp_replace(county_name, '^\s+|\s+$', '', 'g')) AS county_key, CASE WHEN regexp_full_match(month_date_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(substring(month_date_yyyymm, 1, 4) AS INT), CAST(substring(month_date_yyyymm, 5, 2) AS INT), 1) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(median_listing_price_per_square_foot, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(median_listing_price_per_square_foot, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price_per_sqft,
         CASE WHEN regexp_full_match(regexp_replace(median_listing_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(median_listing_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS median_price
  FROM newest
),
kept AS (
  SELECT * FROM rows
  WHERE date IS NOT NULL AND date >= DATE '2019-01-01'
    AND (price_per_sqft IS NOT NULL OR median_price IS NOT NULL)
),
panel AS (
SELECT date, array_to_string(list_transform(regexp_extract_all(split_part(county_key, ',', 1), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), '') || ' County' AS county, price_per_sqft, median_price
FROM kept
WHERE county_key IN ('alameda, ca', 'contra costa, ca', 'marin, ca', 'napa, ca', 'san francisco, ca',
                     'san mateo, ca', 'santa clara, ca', 'solano, ca', 'sonoma, ca')
),
long AS (
  SELECT 'median_price' AS measure, date AS month, county, median_price AS value FROM panel
  UNION ALL SELECT 'price_per_sqft', date, county, price_per_sqft FROM panel
)
SELECT measure, month,
       max(CASE WHEN county = 'Alameda County' THEN value END) AS "Alameda County",
       max(CASE WHEN county = 'Contra Costa County' THEN value END) AS "Contra Costa County",
       max(CASE WHEN county = 'Marin County' THEN value END) AS "Marin County",
       max(CASE WHEN county = 'Napa County' THEN value END) AS "Napa County",
       max(CASE WHEN county = 'San Francisco County' THEN value END) AS "San Francisco County",
       max(CASE WHEN county = 'San Mateo County' THEN value END) AS "San Mateo County",
       max(CASE WHEN county = 'Santa Clara County' THEN value END) AS "Santa Clara County",
       max(CASE WHEN county = 'Solano County' THEN value END) AS "Solano County",
       max(CASE WHEN county = 'Sonoma County' THEN value END) AS "Sonoma County"
FROM long GROUP BY ALL
