-- arrival_lag: expected result in DuckDB SQL over the input tables, registered as views by name.
WITH recs AS (
  SELECT partition, "offset", "timestamp" AT TIME ZONE 'UTC' AS arrival, CASE WHEN value IS NULL THEN NULL WHEN try(decode(value)) IS NOT NULL THEN decode(value) ELSE decode(unhex(regexp_replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|([0-9A-F]{2})', '\1<\2>', 'g'), '<>', '', 'g'), '<[0-9A-F]{2}>', 'EFBFBD', 'g'))) END AS raw FROM log_topic
), lines AS (
  SELECT *, regexp_replace(raw, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS line FROM recs
), matched AS (
  SELECT *, coalesce(regexp_matches(line, '\A\[([^\]]+)\] ([^ \t\n\x0B\f\r]+) +(\[[^\]]*\]|[^\n\r\x{85}\x{2028}\x{2029}]+?) ([^ \t\n\x0B\f\r]+) - ([^\n\r\x{85}\x{2028}\x{2029}]+)\z'), false) AS accepted,
         regexp_extract(line, '\A\[([^\]]+)\] ([^ \t\n\x0B\f\r]+) +(\[[^\]]*\]|[^\n\r\x{85}\x{2028}\x{2029}]+?) ([^ \t\n\x0B\f\r]+) - ([^\n\r\x{85}\x{2028}\x{2029}]+)\z', ['time_text', 'level', 'thread_raw', 'location', 'msg']) AS g
  FROM lines
), classified AS (
  SELECT partition, "offset", arrival, raw, accepted,
         g.time_text AS time_text, g.level AS level,
         trim(CASE WHEN g.thread_raw LIKE '[%]' THEN g.thread_raw[2:-2] ELSE g.thread_raw END) AS thread,
         g.location AS location, g.msg AS msg
  FROM matched
), entries AS (
  SELECT partition, "offset", time_text, CASE WHEN regexp_matches(time_text, '\A[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z') THEN try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS "dateTime", level, thread, location, msg
  FROM classified WHERE accepted
), routed AS (
  SELECT partition, "offset", arrival,
         CASE WHEN NOT accepted THEN 'rejected' WHEN level = 'ERROR' THEN 'stderr' ELSE 'stdout' END AS route,
         CASE WHEN accepted THEN msg ELSE raw END AS value
  FROM classified
), decoded AS (
  SELECT e.*, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT' THEN CASE WHEN json_valid(msg) THEN msg END END, '$.level') AS payload_level, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT' THEN CASE WHEN json_valid(msg) THEN msg END END, '$.trackId') AS payload_trackId,
         json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT' THEN CASE WHEN json_valid(msg) THEN msg END END, '$.body') AS payload_body, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT' THEN CASE WHEN json_valid(msg) THEN msg END END, '$.ts') AS payload_ts
  FROM entries e
), arrived AS (
  SELECT d.partition, d."offset", r.arrival, d.payload_ts FROM decoded d JOIN recs r ON d.partition = r.partition AND d."offset" = r."offset"
), timed AS (
  SELECT arrival, (SELECT CASE WHEN regexp_matches(payload_ts, '\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))\z') THEN try_strptime(x.d || ' ' || x.h || ':' || x.mi || ':' || CASE WHEN x.s = '' THEN '00' ELSE x.s END, '%Y-%m-%d %H:%M:%S') + to_microseconds(CASE WHEN x.f = '' THEN 0 ELSE CAST(rpad(x.f, 6, '0') AS BIGINT) END) - CASE WHEN x.z = 'Z' THEN INTERVAL 0 MINUTE ELSE (CASE WHEN x.sg = '-' THEN -1 ELSE 1 END) * (to_minutes(CAST(x.oh AS BIGINT) * 60 + CAST(x.om AS BIGINT))) END END FROM (SELECT unnest(regexp_extract(payload_ts, '\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))\z', ['d','h','mi','s','f','z','sg','oh','om']))) x) AS event_time FROM arrived
)
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS total, count(*) FILTER (WHERE arrival > event_time + INTERVAL 10 SECOND) AS late,
       max(epoch_us(arrival) - epoch_us(event_time)) / 1000000.0 AS max_lag_seconds
FROM timed WHERE event_time IS NOT NULL AND arrival IS NOT NULL GROUP BY 1, 2
