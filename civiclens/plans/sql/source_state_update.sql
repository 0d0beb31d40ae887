-- Stored source state after a refresh on 2025-12-01 00:00.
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
SELECT coalesce(c.source, s.source) AS source,
       CASE WHEN coalesce(c.changed, FALSE) THEN c.etag ELSE s.etag END AS etag,
       CASE WHEN coalesce(c.changed, FALSE) THEN c.last_modified ELSE s.last_modified END AS last_modified,
       CASE WHEN coalesce(c.changed, FALSE) THEN '2025-12-01T00:00:00' ELSE s.last_ingested END
         AS last_ingested
FROM changed c FULL JOIN source_state s ON s.source = c.source
