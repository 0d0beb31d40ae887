-- Missing, blank, non-numeric and usable values per snapshot and county measure column.
WITH long AS (
  SELECT snapshot, column_name, v
  FROM (SELECT snapshot, median_listing_price, median_listing_price_per_square_foot, active_listing_count, median_days_on_market FROM county_inventory)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (median_listing_price, median_listing_price_per_square_foot, active_listing_count, median_days_on_market))
)
SELECT snapshot, column_name,
       count(*) FILTER (WHERE v IS NULL) AS null_values,
       count(*) FILTER (WHERE v IS NOT NULL AND regexp_replace(v, '^\s+|\s+$', '', 'g') = '') AS blank_values,
       count(*) FILTER (WHERE v IS NOT NULL AND regexp_replace(v, '^\s+|\s+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid_values,
       count(*) FILTER (WHERE v IS NOT NULL AND regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS numeric_values
FROM long GROUP BY ALL
