-- load_log_files: expected result in DuckDB SQL over the input tables, registered as views by name.
SELECT path, line_no, value FROM log_files
