"""Every job with expected-result SQL equals that SQL, run by DuckDB over the same tables."""

from importlib import resources

import pytest

from logsift.plans import file_queries, generator_queries, incident_queries, stream_queries, topic_queries
from tests.oracle import diff, expected_sql

# Streaming jobs come first so a job that has both forms is checked in the form it runs.
MODULES = (stream_queries, topic_queries, file_queries, generator_queries, incident_queries)


def _job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


NAMES = sorted(
    p.name[: -len(".sql")]
    for p in resources.files("logsift.plans").joinpath("sql").iterdir()
    if p.name.endswith(".sql") and _job(p.name[: -len(".sql")]) is not None
)


INCIDENTS = [name for name in NAMES if hasattr(incident_queries, name)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_matches_expected_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    result = _job(name)(spark, tables)
    assert diff(result, tables, expected_sql(name)) == ""
