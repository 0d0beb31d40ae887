-- Which housing sources have a new version, from the latest probe and the stored state.
WITH latest AS (
  SELECT * FROM source_versions QUALIFY row_number() OVER (PARTITION BY source ORDER BY fetched_at DESC) = 1
),
changed AS (
  SELECT l.source, l.etag, l.last_modified,
         NOT coalesce(s.source IS NOT NULL AND (
           (coalesce(l.etag, '') <> '' AND coalesce(s.etag, '') <> '' AND l.etag = s.etag)
           OR (coalesce(l.last_modified, '') <> '' AND coalesce(s.last_modified, '') <> ''
               AND l.last_modified = s.last_modified)), FALSE) AS changed
  FROM latest l LEFT JOIN source_state s ON s.source = l.source
)
SELECT source, etag, last_modified, changed FROM changed
