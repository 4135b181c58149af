-- keyword_profile: expected result in DuckDB SQL over the input tables, registered as views by name.
WITH t AS (SELECT CASE WHEN value IS NULL THEN NULL WHEN try(decode(value)) IS NOT NULL THEN decode(value) ELSE decode(unhex(regexp_replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|([0-9A-F]{2})', '\1<\2>', 'g'), '<>', '', 'g'), '<[0-9A-F]{2}>', 'EFBFBD', 'g'))) END AS v FROM log_topic)
SELECT count(*) AS total, count(*) FILTER (WHERE contains(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'trace')) AS trace, count(*) FILTER (WHERE contains(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'warn')) AS warn, count(*) FILTER (WHERE contains(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'info')) AS info, count(*) FILTER (WHERE contains(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'debug')) AS debug, count(*) FILTER (WHERE contains(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'error')) AS error, count(*) FILTER (WHERE contains(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'fatal')) AS fatal FROM t
