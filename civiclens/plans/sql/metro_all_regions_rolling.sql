-- Rolling 12-row means of all ten measures for every metro.
WITH newest AS (SELECT * FROM metro_inventory WHERE snapshot = (SELECT max(snapshot) FROM metro_inventory)),
dated AS (SELECT *, CASE WHEN regexp_full_match(month_date_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(substring(month_date_yyyymm, 1, 4) AS INT), CAST(substring(month_date_yyyymm, 5, 2) AS INT), 1) END AS date FROM newest),
valid AS (SELECT * FROM dated WHERE date IS NOT NULL AND cbsa_code IS NOT NULL),
long AS (
  SELECT cbsa_code, date, metric, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (SELECT cbsa_code, date, median_listing_price, active_listing_count, median_days_on_market, new_listing_count, price_reduced_count, pending_listing_count, median_listing_price_per_square_foot, median_square_feet, average_listing_price, total_listing_count FROM valid)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (median_listing_price, active_listing_count, median_days_on_market, new_listing_count, price_reduced_count, pending_listing_count, median_listing_price_per_square_foot, median_square_feet, average_listing_price, total_listing_count))
)
SELECT cbsa_code, metric, date, value,
       avg(value) OVER (PARTITION BY cbsa_code, metric ORDER BY date
                        ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS value_rolling_12m
FROM long
