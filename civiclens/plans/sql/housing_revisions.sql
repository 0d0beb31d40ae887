-- Housing figures that a file version changed from the version before it.
WITH metro AS (
  SELECT 'metro_inventory' AS source, CAST(cbsa_code AS VARCHAR) AS region, month_date_yyyymm AS period, snapshot,
         CASE WHEN NOT isnan(median_listing_price) THEN median_listing_price END AS median_listing_price,
         CASE WHEN NOT isnan(median_listing_price_per_square_foot) THEN median_listing_price_per_square_foot END AS median_listing_price_per_square_foot,
         CASE WHEN NOT isnan(active_listing_count) THEN active_listing_count END AS active_listing_count,
         CASE WHEN NOT isnan(median_days_on_market) THEN median_days_on_market END AS median_days_on_market
  FROM metro_inventory
),
county AS (
  SELECT 'county_inventory' AS source, county_fips AS region, month_date_yyyymm AS period, snapshot,
         median_listing_price, median_listing_price_per_square_foot, active_listing_count, median_days_on_market
  FROM county_inventory
),
cells AS (
  SELECT source, region, period, snapshot, metric, value
  FROM metro UNPIVOT INCLUDE NULLS (value FOR metric IN (median_listing_price, median_listing_price_per_square_foot, active_listing_count, median_days_on_market))
  UNION ALL
  SELECT source, region, period, snapshot, metric,
         CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END
  FROM county UNPIVOT INCLUDE NULLS (value FOR metric IN (median_listing_price, median_listing_price_per_square_foot, active_listing_count, median_days_on_market))
),
versions AS (
  SELECT source, snapshot, lag(snapshot) OVER (PARTITION BY source ORDER BY snapshot) AS before
  FROM (SELECT DISTINCT 'metro_inventory' AS source, snapshot FROM metro_inventory
        UNION SELECT DISTINCT 'county_inventory', snapshot FROM county_inventory)
)
SELECT n.source, n.region, n.metric,
       make_date(CAST(substring(n.period, 1, 4) AS INT), CAST(substring(n.period, 5, 2) AS INT), 1) AS month,
       n.snapshot, o.value AS old_value, n.value AS new_value,
       CASE WHEN o.value <> 0 THEN (n.value - o.value) / o.value END AS change_share
FROM cells n
JOIN versions v ON v.source = n.source AND v.snapshot = n.snapshot
JOIN cells o ON o.source = n.source AND o.region = n.region AND o.metric = n.metric AND o.period = n.period AND o.snapshot = v.before
WHERE n.value IS DISTINCT FROM o.value AND regexp_full_match(n.period, '[0-9]{4}(0[1-9]|1[0-2])')
