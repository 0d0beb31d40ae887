-- Episodes of cases about one service at one address, more than 30 days apart.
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
),
cases AS (
  SELECT lower(regexp_replace(service_name, '^\s+|\s+$', '', 'g')) AS service, requested_datetime AS asked,
         replace(replace(replace(replace(replace(replace(replace(replace(replace(array_to_string(list_transform(regexp_extract_all(regexp_replace(split_part(address, ',', 1), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ' St', ' ST'), ' Ave', ' AVE'), ' Blvd', ' BLVD'), ' Rd', ' RD'), ' Dr', ' DR'), ' Ln', ' LN'), ' Ct', ' CT'), ' Pl', ' PL'), ' Hwy', ' HWY') AS address
  FROM cur WHERE requested_datetime IS NOT NULL
),
marked AS (
  SELECT *, lag(asked) OVER (PARTITION BY service, address ORDER BY asked) AS before FROM cases WHERE address <> ''
),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR asked > before + INTERVAL 30 DAY THEN 1 ELSE 0 END)
    OVER (PARTITION BY service, address ORDER BY asked) AS episode
  FROM marked
)
SELECT service, address, CAST(episode AS BIGINT) AS episode, count(*) AS cases, min(asked) AS first_requested, max(asked) AS last_requested,
       (epoch_us(min(asked)) - epoch_us(min(before) FILTER (asked > before + INTERVAL 30 DAY))) / 86400e6 AS days_quiet
FROM numbered GROUP BY ALL
