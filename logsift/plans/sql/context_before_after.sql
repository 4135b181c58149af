-- context_before_after: expected result in DuckDB SQL over the input tables, registered as views by name.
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
), ctx_t AS (
  SELECT "trackId", (SELECT CASE WHEN regexp_matches(ts, '\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))\z') THEN try_strptime(x.d || ' ' || x.h || ':' || x.mi || ':' || CASE WHEN x.s = '' THEN '00' ELSE x.s END, '%Y-%m-%d %H:%M:%S') + to_microseconds(CASE WHEN x.f = '' THEN 0 ELSE CAST(rpad(x.f, 6, '0') AS BIGINT) END) - CASE WHEN x.z = 'Z' THEN INTERVAL 0 MINUTE ELSE (CASE WHEN x.sg = '-' THEN -1 ELSE 1 END) * (to_minutes(CAST(x.oh AS BIGINT) * 60 + CAST(x.om AS BIGINT))) END END FROM (SELECT unnest(regexp_extract(ts, '\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))\z', ['d','h','mi','s','f','z','sg','oh','om']))) x) AS t FROM ctx_p
), err_t AS (
  SELECT partition, "offset", "trackId", (SELECT CASE WHEN regexp_matches(ts, '\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))\z') THEN try_strptime(x.d || ' ' || x.h || ':' || x.mi || ':' || CASE WHEN x.s = '' THEN '00' ELSE x.s END, '%Y-%m-%d %H:%M:%S') + to_microseconds(CASE WHEN x.f = '' THEN 0 ELSE CAST(rpad(x.f, 6, '0') AS BIGINT) END) - CASE WHEN x.z = 'Z' THEN INTERVAL 0 MINUTE ELSE (CASE WHEN x.sg = '-' THEN -1 ELSE 1 END) * (to_minutes(CAST(x.oh AS BIGINT) * 60 + CAST(x.om AS BIGINT))) END END FROM (SELECT unnest(regexp_extract(ts, '\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))\z', ['d','h','mi','s','f','z','sg','oh','om']))) x) AS error_time FROM err_p
)
SELECT e.partition, e."offset", e."trackId", error_time, count(*) FILTER (WHERE t <= error_time) AS before,
       count(*) FILTER (WHERE t > error_time) AS after,
       count(*) FILTER (WHERE c."trackId" IS NOT NULL AND (t IS NULL OR error_time IS NULL)) AS untimed,
       min(t) FILTER (WHERE error_time IS NOT NULL) AS first_context, max(t) FILTER (WHERE error_time IS NOT NULL) AS last_context
FROM err_t e LEFT JOIN ctx_t c ON e."trackId" = c."trackId" GROUP BY ALL
