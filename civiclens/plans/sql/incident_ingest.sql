-- Served incident table: one row per row_id.
SELECT DISTINCT ON (row_id) * FROM incidents
