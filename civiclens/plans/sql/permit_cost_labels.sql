-- Whole-unit permit cost label, or Unknown.
SELECT record_id, CASE WHEN estimated_cost IS NULL THEN '0' WHEN regexp_full_match(estimated_cost, '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN format('{:,}', CAST(round_even(CAST(estimated_cost AS DOUBLE), 0) AS HUGEINT)) ELSE 'Unknown' END AS cost_label FROM (SELECT DISTINCT ON (record_id) * FROM permits)
