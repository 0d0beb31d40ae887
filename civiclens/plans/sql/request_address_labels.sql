-- Short display street address of every current case.
WITH cur AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (
    PARTITION BY service_request_id
    ORDER BY updated_datetime DESC, requested_datetime DESC NULLS LAST,
      updated_datetime DESC NULLS LAST, closed_date DESC NULLS LAST,
      status_description DESC NULLS LAST, status_notes DESC NULLS LAST,
      agency_responsible DESC NULLS LAST, service_name DESC NULLS LAST,
      service_subtype DESC NULLS LAST, service_details DESC NULLS LAST, address DESC NULLS LAST,
      supervisor_district DESC NULLS LAST, neighborhoods_sffind_boundaries DESC NULLS LAST,
      police_district DESC NULLS LAST, source DESC NULLS LAST, lat DESC NULLS LAST,
      long DESC NULLS LAST) = 1
)
SELECT service_request_id, replace(replace(replace(replace(replace(replace(replace(replace(replace(array_to_string(list_transform(regexp_extract_all(regexp_replace(split_part(address, ',', 1), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ' St', ' ST'), ' Ave', ' AVE'), ' Blvd', ' BLVD'), ' Rd', ' RD'), ' Dr', ' DR'), ' Ln', ' LN'), ' Ct', ' CT'), ' Pl', ' PL'), ' Hwy', ' HWY') AS address_label FROM cur
