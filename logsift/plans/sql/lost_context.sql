-- lost_context: expected result in DuckDB SQL over the input tables, registered as views by name.
WITH recs AS (
  SELECT value, partition, "offset", "timestamp" AT TIME ZONE 'UTC' AS arrival, CASE WHEN value IS NULL THEN NULL WHEN try(decode(value)) IS NOT NULL THEN decode(value) ELSE decode(unhex(regexp_replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|([0-9A-F]{2})', '\1<\2>', 'g'), '<>', '', 'g'), '<[0-9A-F]{2}>', 'EFBFBD', 'g'))) END AS raw FROM log_topic
), lines AS (
  SELECT *, regexp_replace(raw, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS line FROM recs
), matched AS (
  SELECT *, coalesce(regexp_matches(line, '\A\[([^\]]+)\] ([^ \t\n\x0B\f\r]+) +(\[[^\]]*\]|[^\n\r\x{85}\x{2028}\x{2029}]+?) ([^ \t\n\x0B\f\r]+) - ([^\n\r\x{85}\x{2028}\x{2029}]+)\z'), false) AS accepted,
         regexp_extract(line, '\A\[([^\]]+)\] ([^ \t\n\x0B\f\r]+) +(\[[^\]]*\]|[^\n\r\x{85}\x{2028}\x{2029}]+?) ([^ \t\n\x0B\f\r]+) - ([^\n\r\x{85}\x{2028}\x{2029}]+)\z', ['time_text', 'level', 'thread_raw', 'location', 'msg']) AS g
  FROM lines
), classified AS (
  SELECT value, partition, "offset", arrival, raw, accepted,
         g.time_text AS time_text, g.level AS level,
         trim(CASE WHEN g.thread_raw LIKE '[%]' THEN g.thread_raw[2:-2] ELSE g.thread_raw END) AS thread,
         g.location AS location, g.msg AS msg
  FROM matched
), messages AS (
  SELECT *, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT' THEN CASE WHEN json_valid(msg) THEN msg END END, '$.level') AS payload_level, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT' THEN CASE WHEN json_valid(msg) THEN msg END END, '$.trackId') AS "trackId",
         json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT' THEN CASE WHEN json_valid(msg) THEN msg END END, '$.body') AS body, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT' THEN CASE WHEN json_valid(msg) THEN msg END END, '$.ts') AS ts
  FROM classified WHERE accepted
), timed AS (
  SELECT *, (SELECT CASE WHEN regexp_matches(ts, '\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))\z') THEN try_strptime(x.d || ' ' || x.h || ':' || x.mi || ':' || CASE WHEN x.s = '' THEN '00' ELSE x.s END, '%Y-%m-%d %H:%M:%S') + to_microseconds(CASE WHEN x.f = '' THEN 0 ELSE CAST(rpad(x.f, 6, '0') AS BIGINT) END) - CASE WHEN x.z = 'Z' THEN INTERVAL 0 MINUTE ELSE (CASE WHEN x.sg = '-' THEN -1 ELSE 1 END) * (to_minutes(CAST(x.oh AS BIGINT) * 60 + CAST(x.om AS BIGINT))) END END FROM (SELECT unnest(regexp_extract(ts, '\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))\z', ['d','h','mi','s','f','z','sg','oh','om']))) x) AS event_time FROM messages
), keyed AS (
  SELECT *, CASE WHEN json_valid(msg) THEN CASE WHEN json_type(msg) = 'OBJECT' THEN list_filter(json_keys(msg), lambda k: lower(k) = 'trackid' AND k <> 'trackId') END END AS alike FROM timed
), repaired AS (
  SELECT *, nullif(lower(regexp_replace(coalesce("trackId", CASE WHEN len(alike) = 1 THEN json_extract_string(msg, '$.' || alike[1]) END), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')), '') AS repaired_id FROM keyed
), errors AS (
  SELECT repaired_id, count(*) AS errors FROM repaired WHERE level = 'ERROR' AND repaired_id IS NOT NULL GROUP BY 1
)
SELECT partition, "offset", "trackId", c.repaired_id, errors FROM repaired c JOIN errors e ON c.repaired_id = e.repaired_id
WHERE level <> 'ERROR' AND ("trackId" IS NULL OR "trackId" NOT IN (SELECT "trackId" FROM repaired WHERE level = 'ERROR' AND "trackId" IS NOT NULL))
