-- Served permit table: one row per record_id with the parsed point and numeric cost.
SELECT record_id, permit_number, status, issued_date, completed_date,
       struct_extract(location, 'coordinates')[2] AS latitude,
       struct_extract(location, 'coordinates')[1] AS longitude,
       CASE WHEN regexp_full_match(estimated_cost, '([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN CAST(estimated_cost AS DOUBLE) END AS estimated_cost_value
FROM (SELECT DISTINCT ON (record_id) * FROM permits)
