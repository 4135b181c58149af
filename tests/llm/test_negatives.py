"""Hard negatives, against all scores of small sets of vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(rows, best):
    known = [(i, np.floor(256 * np.array(v, dtype=np.float32).astype(float)), label) for i, v, label in rows if v is not None and label is not None and i is not None and None not in v and np.isfinite(v).all()]
    out = []
    for a, (anchor, vector, label) in enumerate(known):
        if anchor % 10:
            continue
        scored = sorted((-int(v[: len(vector)] @ vector[: len(v)]), i, other == label) for b, (i, v, other) in enumerate(known) if b != a)
        for score, positive, _ in [s for s in scored if s[2]][:best]:
            fit = [s for s in scored if not s[2] and 80 * -score <= 100 * -s[0] <= 100 * -score][:best]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    chance = np.random.default_rng(5)
    centres = chance.standard_normal((6, 8))
    rows = []
    for i in range(400):
        v = centres[i % 6] + 0.4 * chance.standard_normal(8)
        rows.append((i, (v / np.linalg.norm(v)).tolist(), int(chance.integers(0, 4))))
    # Copies under several labels, and vectors that take no part or hold few numbers.
    rows += [(1000 + i, rows[10][1], i % 4) for i in range(90)]
    rows += [(2000, None, 1), (2010, [float("nan")] * 8, 1), (2020, [None] * 8, 1), (2030, rows[0][1], None), (None, rows[0][1], 1), (2040, [0.0] * 8, 2), (2050, [], 2), (2060, [0.5, 0.5], 3), (2070, [float("inf")] + [0.0] * 7, 0)]
    return rows


@pytest.mark.parametrize("sizes", [{}, {"shelf_rows": 50, "page_rows": 7, "anchor_rows": 11}])
def test_negatives_match_brute_force(spark, vectors, sizes):
    table = spark.createDataFrame(vectors, SCHEMA).withColumns({"row": F.lit("clash"), "score": F.lit("clash")}).repartition(3)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, **sizes)
    assert sorted(map(tuple, found.collect())) == _expected(vectors, 5)


def test_repeated_rows_are_rows_of_their_own(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.0], 2), (2, [0.9, 0.0], 2)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.select("positive_id", "rank", "negative_id").collect())) == [(1, 1, 2), (1, 1, 2), (1, 2, 2), (1, 2, 2)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(0, None, None)]])
def test_tables_without_pairs(spark, rows):
    assert negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


def test_boxes_bound_the_scores_and_pages_hold_every_row_once():
    chance = np.random.default_rng(1)
    vectors, anchors = chance.standard_normal((1000, 3)), chance.standard_normal((20, 3))
    pages = list(negatives.packed_pages(vectors, np.arange(1000), 64, [0, 1, 2]))
    assert sorted(np.concatenate(pages)) == list(range(1000)) and max(map(len, pages)) == 64
    boxes = np.stack([[vectors[p].min(axis=0), vectors[p].max(axis=0)] for p in pages])
    least, most = negatives.score_bounds(anchors, boxes[:, 0], boxes[:, 1])
    for number, page in enumerate(pages):
        scores = anchors @ vectors[page].T
        assert (least[:, number] <= scores.min(axis=1) + 1e-9).all() and (most[:, number] >= scores.max(axis=1) - 1e-9).all()
    # Pages of near rows rule most others out.
    assert (most < np.sort(anchors @ vectors.T, axis=1)[:, -5:-4]).mean() > 0.5
