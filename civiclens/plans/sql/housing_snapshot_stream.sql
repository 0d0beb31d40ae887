-- Every housing version seen, flagged when a newer version of its source exists.
WITH v AS (
  SELECT DISTINCT 'metro_inventory' AS source, snapshot FROM metro_inventory
  UNION ALL SELECT DISTINCT 'county_inventory', snapshot FROM county_inventory
)
SELECT source, snapshot, snapshot < max(snapshot) OVER (PARTITION BY source) AS superseded FROM v
