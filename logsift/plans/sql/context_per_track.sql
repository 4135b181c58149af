-- context_per_track: expected result in DuckDB SQL over the input tables, registered as views by name.
WITH ctx AS (
  SELECT topic, partition, "offset", CASE WHEN value IS NULL THEN NULL WHEN try(decode(value)) IS NOT NULL THEN decode(value) ELSE decode(unhex(regexp_replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|([0-9A-F]{2})', '\1<\2>', 'g'), '<>', '', 'g'), '<[0-9A-F]{2}>', 'EFBFBD', 'g'))) END AS value_text FROM stdout_topic
), ctx_p AS (
  SELECT *, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(value_text) THEN value_text END) = 'OBJECT' THEN CASE WHEN json_valid(value_text) THEN value_text END END, '$.level') AS level, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(value_text) THEN value_text END) = 'OBJECT' THEN CASE WHEN json_valid(value_text) THEN value_text END END, '$.trackId') AS "trackId",
         json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(value_text) THEN value_text END) = 'OBJECT' THEN CASE WHEN json_valid(value_text) THEN value_text END END, '$.body') AS body, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(value_text) THEN value_text END) = 'OBJECT' THEN CASE WHEN json_valid(value_text) THEN value_text END END, '$.ts') AS ts
  FROM ctx
),
err AS (
  SELECT topic, partition, "offset", CASE WHEN value IS NULL THEN NULL WHEN try(decode(value)) IS NOT NULL THEN decode(value) ELSE decode(unhex(regexp_replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|([0-9A-F]{2})', '\1<\2>', 'g'), '<>', '', 'g'), '<[0-9A-F]{2}>', 'EFBFBD', 'g'))) END AS value_text FROM stderr_topic
), err_p AS (
  SELECT *, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(value_text) THEN value_text END) = 'OBJECT' THEN CASE WHEN json_valid(value_text) THEN value_text END END, '$.level') AS level, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(value_text) THEN value_text END) = 'OBJECT' THEN CASE WHEN json_valid(value_text) THEN value_text END END, '$.trackId') AS "trackId",
         json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(value_text) THEN value_text END) = 'OBJECT' THEN CASE WHEN json_valid(value_text) THEN value_text END END, '$.body') AS body, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(value_text) THEN value_text END) = 'OBJECT' THEN CASE WHEN json_valid(value_text) THEN value_text END END, '$.ts') AS ts
  FROM err
), ec AS (
  SELECT "trackId", count(*) AS errors FROM err_p WHERE "trackId" IS NOT NULL GROUP BY 1
), cc AS (
  SELECT "trackId", count(*) AS context FROM ctx_p WHERE "trackId" IS NOT NULL GROUP BY 1
)
SELECT ec."trackId", ec.errors, coalesce(cc.context, 0) AS context, ec.errors * coalesce(cc.context, 0) AS pairs
FROM ec LEFT JOIN cc ON ec."trackId" = cc."trackId"
