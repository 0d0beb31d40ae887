-- The county price panel for every county.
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
)
SELECT county_fips, county_key, date, price_per_sqft, median_price FROM kept
