-- Years of each home-metro metric matrix ranked newest first.
WITH newest AS (SELECT * FROM metro_inventory WHERE snapshot = (SELECT max(snapshot) FROM metro_inventory)),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(month_date_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])')
                 THEN make_date(CAST(substring(month_date_yyyymm, 1, 4) AS INT),
                                CAST(substring(month_date_yyyymm, 5, 2) AS INT), 1) END AS date
  FROM newest
),
long AS (
  SELECT date, metric, value
  FROM (SELECT date, median_listing_price, median_listing_price_per_square_foot, active_listing_count,
               median_days_on_market FROM dated WHERE date IS NOT NULL AND cbsa_code = 41860)
    UNPIVOT (value FOR metric IN (median_listing_price, median_listing_price_per_square_foot,
                                  active_listing_count, median_days_on_market))
),
years AS (
  SELECT DISTINCT metric, year(date)::INT AS year FROM long
  WHERE date >= DATE '2020-01-01' AND value IS NOT NULL AND NOT isnan(value)
)
SELECT metric, year, rnk AS rank, rnk = 0 AS is_newest, least(rnk, 5) AS slot
FROM (SELECT *, (dense_rank() OVER (PARTITION BY metric ORDER BY year DESC) - 1)::INT AS rnk FROM years)
