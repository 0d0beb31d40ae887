-- Sum and mean of numeric permit cost per neighborhood and issue month.
WITH p AS (SELECT DISTINCT ON (record_id) * FROM permits WHERE issued_date IS NOT NULL),
c AS (
  SELECT *, CASE WHEN regexp_full_match(estimated_cost, '([0-9]+\.?[0-9]*|\.[0-9]+)')
                 THEN CAST(estimated_cost AS DOUBLE) END AS cost
  FROM p
)
SELECT neighborhoods_analysis_boundaries AS neighborhood,
       CAST(date_trunc('month', issued_date) AS DATE) AS month, count(*) AS permits,
       coalesce(sum(cost), 0.0) AS total_cost, avg(cost) AS mean_cost
FROM c GROUP BY ALL
