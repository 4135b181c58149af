-- error_context_from_files: expected result in DuckDB SQL over the input tables, registered as views by name.
WITH lines AS (
  SELECT path, line_no, value AS raw, regexp_replace(value, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS line FROM log_files
), matched AS (
  SELECT *, coalesce(regexp_matches(line, '\A\[([^\]]+)\] ([^ \t\n\x0B\f\r]+) +(\[[^\]]*\]|[^\n\r\x{85}\x{2028}\x{2029}]+?) ([^ \t\n\x0B\f\r]+) - ([^\n\r\x{85}\x{2028}\x{2029}]+)\z'), false) AS accepted,
         regexp_extract(line, '\A\[([^\]]+)\] ([^ \t\n\x0B\f\r]+) +(\[[^\]]*\]|[^\n\r\x{85}\x{2028}\x{2029}]+?) ([^ \t\n\x0B\f\r]+) - ([^\n\r\x{85}\x{2028}\x{2029}]+)\z', ['time_text', 'level', 'thread_raw', 'location', 'msg']) AS g
  FROM lines
), classified AS (
  SELECT path, line_no, raw, accepted, g.level AS level, g.msg AS msg FROM matched
), routed AS (
  SELECT path, line_no,
         CASE WHEN NOT accepted THEN 'rejected' WHEN level = 'ERROR' THEN 'stderr' ELSE 'stdout' END AS route,
         CASE WHEN accepted THEN msg ELSE raw END AS value
  FROM classified
), decoded AS (
  SELECT level, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT' THEN CASE WHEN json_valid(msg) THEN msg END END, '$.level') AS payload_level, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT' THEN CASE WHEN json_valid(msg) THEN msg END END, '$.trackId') AS payload_trackId,
         json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT' THEN CASE WHEN json_valid(msg) THEN msg END END, '$.body') AS payload_body, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT' THEN CASE WHEN json_valid(msg) THEN msg END END, '$.ts') AS payload_ts
  FROM classified WHERE accepted
), ctx AS (
  SELECT payload_level AS level, payload_trackId AS "trackId", payload_body AS body, payload_ts AS ts FROM decoded WHERE level <> 'ERROR'
), err AS (
  SELECT payload_trackId AS "trackId", payload_ts AS ts FROM decoded WHERE level = 'ERROR'
)
SELECT c.level, c."trackId", c.body, c.ts FROM ctx c JOIN err e ON c."trackId" = e."trackId"
