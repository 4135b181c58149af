-- stitch_stack_traces: expected result in DuckDB SQL over the input tables, registered as views by name.
WITH lines AS (
  SELECT path, line_no, value AS raw, regexp_replace(value, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS line FROM log_files
), matched AS (
  SELECT *, coalesce(regexp_matches(line, '\A\[([^\]]+)\] ([^ \t\n\x0B\f\r]+) +(\[[^\]]*\]|[^\n\r\x{85}\x{2028}\x{2029}]+?) ([^ \t\n\x0B\f\r]+) - ([^\n\r\x{85}\x{2028}\x{2029}]+)\z'), false) AS accepted,
         regexp_extract(line, '\A\[([^\]]+)\] ([^ \t\n\x0B\f\r]+) +(\[[^\]]*\]|[^\n\r\x{85}\x{2028}\x{2029}]+?) ([^ \t\n\x0B\f\r]+) - ([^\n\r\x{85}\x{2028}\x{2029}]+)\z', ['time_text', 'level', 'thread_raw', 'location', 'msg']) AS g
  FROM lines
), classified AS (
  SELECT path, line_no, raw, accepted, g.time_text AS time_text, g.level AS level, g.location AS location, g.msg AS msg,
         count(*) FILTER (WHERE accepted) OVER (PARTITION BY path ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS entry
  FROM matched
), entries AS (
  SELECT path, min(line_no) AS line_no, count(*) AS lines, max(time_text) FILTER (WHERE accepted) AS time_text,
         max(level) FILTER (WHERE accepted) AS level, max(location) FILTER (WHERE accepted) AS location, max(msg) FILTER (WHERE accepted) AS msg,
         string_agg(raw, chr(10) ORDER BY line_no) FILTER (WHERE NOT accepted) AS trace
  FROM classified GROUP BY path, entry
)
SELECT path, line_no, lines, CASE WHEN regexp_matches(time_text, '\A[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z') THEN try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS "dateTime", level, location, msg, trace FROM entries
