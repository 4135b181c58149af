-- generated_error_share: expected result in DuckDB SQL over the input tables, registered as views by name.
WITH b AS (
  SELECT run_id, rows, error_cap,
         CASE WHEN error_cap <= 0 THEN NULL ELSE greatest(11, CAST(ceil(1 / error_cap) AS BIGINT)) END AS block
  FROM generator_runs
)
SELECT run_id, rows AS total, CASE WHEN block IS NULL THEN 0 ELSE rows // block END AS error,
       CASE WHEN block IS NULL OR rows = 0 THEN 0 ELSE rows // block / rows END AS error_share
FROM b
