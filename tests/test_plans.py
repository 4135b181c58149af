"""Physical plans: no Python evaluation, no Cartesian product, narrow scans, one pass."""

import pytest

from logsift.plans import file_queries, topic_queries


def _plan(df):
    """The executed plan; after a run, only its final adaptive form."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [
        topic_queries.reduce_raw_logs,
        topic_queries.error_context,
        topic_queries.error_context_within,
        topic_queries.level_mix,
        topic_queries.route_json_logs,
        topic_queries.build_payloads,
        file_queries.error_context_from_files,
    ],
)
def test_no_python_and_no_cartesian_product(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_keyword_profile_scans_once_and_reads_only_value(spark, sf001):
    df = topic_queries.keyword_profile(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<value:binary>" in plan


def test_error_side_reads_only_what_the_join_needs(spark, sf001):
    physical = _plan(topic_queries.error_context(spark, sf001))
    assert "struct<value:binary>" in physical


def test_raw_error_branch_is_prefiltered(spark, sf001):
    physical = _plan(topic_queries.reduce_raw_logs(spark, sf001))
    assert "Contains" in physical or "contains" in physical


def test_nothing_is_shuffled_before_parsing(spark, sf001):
    for job in (topic_queries.parse_log_lines, topic_queries.decode_payloads, file_queries.error_context_from_files):
        assert "RoundRobinPartitioning" not in _plan(job(spark, sf001))
