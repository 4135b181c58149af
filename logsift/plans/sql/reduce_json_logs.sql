-- reduce_json_logs: expected result in DuckDB SQL over the input tables, registered as views by name.
WITH recs AS (
  SELECT partition, "offset", CASE WHEN value IS NULL THEN NULL WHEN try(decode(value)) IS NOT NULL THEN decode(value) ELSE decode(unhex(regexp_replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|([0-9A-F]{2})', '\1<\2>', 'g'), '<>', '', 'g'), '<[0-9A-F]{2}>', 'EFBFBD', 'g'))) END AS raw FROM json_log_topic
), j AS (
  SELECT *, CASE WHEN json_type(CASE WHEN json_valid(raw) THEN raw END) = 'OBJECT' THEN CASE WHEN json_valid(raw) THEN raw END END AS obj FROM recs
), r AS (
  SELECT partition, "offset", raw,
         CASE WHEN obj IS NULL OR json_type(obj, '$.level') IS NULL OR json_type(obj, '$.level') = 'NULL' THEN 'rejected'
              WHEN json_type(obj, '$.level') = 'VARCHAR' AND json_extract_string(obj, '$.level') = 'ERROR' THEN 'stderr'
              ELSE 'stdout' END AS route,
         CASE WHEN json_type(obj, '$.message') = 'VARCHAR' THEN json_extract_string(obj, '$.message') END AS message
  FROM j
), p AS (
  SELECT route, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(message) THEN message END) = 'OBJECT' THEN CASE WHEN json_valid(message) THEN message END END, '$.level') AS level, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(message) THEN message END) = 'OBJECT' THEN CASE WHEN json_valid(message) THEN message END END, '$.trackId') AS "trackId",
         json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(message) THEN message END) = 'OBJECT' THEN CASE WHEN json_valid(message) THEN message END END, '$.body') AS body, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(message) THEN message END) = 'OBJECT' THEN CASE WHEN json_valid(message) THEN message END END, '$.ts') AS ts
  FROM r WHERE route <> 'rejected'
)
SELECT c.level, c."trackId", c.body, c.ts FROM p c JOIN p e ON c."trackId" = e."trackId"
WHERE c.route = 'stdout' AND e.route = 'stderr'
