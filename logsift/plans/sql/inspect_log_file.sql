-- inspect_log_file: expected result in DuckDB SQL over the input tables, registered as views by name.
SELECT path, count(*) AS total, count(*) FILTER (WHERE contains(translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'trace')) AS trace, count(*) FILTER (WHERE contains(translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'warn')) AS warn, count(*) FILTER (WHERE contains(translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'info')) AS info, count(*) FILTER (WHERE contains(translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'debug')) AS debug, count(*) FILTER (WHERE contains(translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'error')) AS error, count(*) FILTER (WHERE contains(translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'fatal')) AS fatal FROM log_files GROUP BY path
