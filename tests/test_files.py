"""Numbered lines of log files that are read in several splits."""

import gzip

import pytest
from logsift.plans.tables import table


def _write(folder, name, lines, end="\n"):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(("\n".join(lines) + end).encode())
    return {(name, number, line) for number, line in enumerate(lines, 1)}


def _found(lines):
    rows = [(r["path"].rsplit("/", 1)[1], r["line_no"], r["value"]) for r in lines.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("name, passed_over", [("log_files", False), ("log_topic", True)])
def test_only_topic_dumps_may_lose_files_while_read(spark, tmp_path, name, passed_over):
    spark.range(10).repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = table(spark, str(tmp_path), name)
    next((tmp_path / f"{name}.parquet").glob("part-*")).unlink()
    if passed_over:
        assert len(rows.collect()) < 10
    else:
        with pytest.raises(Exception, match="(?i)not.?exist"):
            rows.collect()
