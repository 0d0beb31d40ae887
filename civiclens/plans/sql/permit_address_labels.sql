-- Street address composed from number, name and suffix.
SELECT record_id, CASE WHEN len(list_filter([street_number, street_name, street_suffix], lambda x: x IS NOT NULL AND x <> 'Not Available')) = 0 THEN 'Address Unknown' ELSE array_to_string(list_filter([street_number, street_name, street_suffix], lambda x: x IS NOT NULL AND x <> 'Not Available'), ' ') END AS address FROM (SELECT DISTINCT ON (record_id) * FROM permits)
