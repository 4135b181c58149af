"""Hard negatives for contrastive training, searched in R-trees over vectors of whole numbers.

Rows are packed by sort-tile-recursive: sorted along one axis, cut into slabs, each
slab sorted along the next axis, and so on. The first cuts deal the rows to shelves, which
Spark searches side by side; the others end in pages of a few hundred rows. The smallest box around a
page bounds, one coordinate after the other, what its rows can score with an anchor. An anchor opens the pages of a
shelf from the highest bound downwards. It leaves out boxes outside the wanted scores, and
stops at those strictly below the last of its best rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.batches import in_slices
from logsift.session import stored

_MERGE_GROUPS = 64
# Inner products of vectors shorter than this are exact in double precision.
_LONGEST = 2.0**26


def whole_numbers(vector: list[float] | None, scale: int) -> bytes | None:
    """``floor(scale * x)`` of each component as 32-bit integers; None if the vector takes no part."""
    if vector is None:
        return None
    values = np.floor(scale * np.array(vector, dtype=np.float64))
    return values.astype(np.int32).tobytes() if np.isfinite(values).all() and np.linalg.norm(values) < _LONGEST else None


def packed_pages(vectors: np.ndarray, rows: np.ndarray, capacity: int, axes: list[int]) -> Iterator[np.ndarray]:
    """Sort-tile-recursive: the numbers ``rows`` in pages of ``capacity``, near rows together."""
    pages = -(-len(rows) // capacity)
    if pages <= 1 or not axes:
        yield from (rows[at : at + capacity] for at in range(0, len(rows), capacity))
        return
    slabs = int(np.ceil(pages ** (1 / len(axes))))
    rows = rows[vectors[rows, axes[0]].argsort(kind="stable")]
    length = -(-pages // slabs) * capacity
    for at in range(0, len(rows), length):
        yield from packed_pages(vectors, rows[at : at + length], capacity, axes[1:])


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product that each anchor can have with a point in each box."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _matrix(data: list[bytes], width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    return np.stack([np.frombuffer(v.ljust(4 * width, b"\0"), dtype=np.int32) for v in data]).astype(np.float64)


def _shelved(batches: Iterator[pa.RecordBatch], width: int, page_rows: int) -> Iterator[pa.RecordBatch]:
    """Pack the rows of one shelf into pages, each with its box."""
    shelf = pa.Table.from_batches(held) if (held := list(batches)) else None
    if not shelf:
        return
    vectors = _matrix(shelf.column("vector").to_pylist(), width)
    axes = np.argsort(-vectors.std(axis=0), kind="stable").tolist()
    columns = [shelf.column(name).to_numpy() for name in ("row", "id", "label")]
    for page in packed_pages(vectors, np.arange(len(vectors)), page_rows, axes):
        own = vectors[page].astype(np.int32)
        parts = [own.min(axis=0), own.max(axis=0), *[column[page] for column in columns], own]
        yield pa.record_batch([shelf.column("shelf")[:1].combine_chunks(), *[pa.array([part.tobytes()]) for part in parts]], names=["shelf", "low", "high", "rows", "ids", "labels", "vectors"])


class _Goal:
    """The best rows so far with scores from ``least`` to ``most``; equal scores go by id."""

    def __init__(self, least: float, most: float, best: int):
        self.least, self.most, self.best = least, most, best
        self.found = np.zeros((3, 0), dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= self.least) & (scores <= self.most))
        if len(fit):
            found = np.concatenate([self.found, np.stack([scores[fit].astype(np.int64), ids[fit], rows[fit]])], axis=1)
            self.found = found[:, np.lexsort((found[2], found[1], -found[0]))[: self.best]]
            if self.found.shape[1] == self.best:
                self.least = max(self.least, self.found[0, -1])


def _searched(pages: pa.Table, anchors: pa.Table, width: int, same_label: bool, best: int, percent: int) -> pa.Table:
    """The best rows of a shelf for each anchor, or for each positive of each anchor."""
    out = []
    if len(pages) and len(anchors):
        boxes = [np.frombuffer(b"".join(pages.column(c).to_pylist()), dtype=np.int32).reshape(-1, width).astype(np.float64) for c in ("low", "high")]
        rows, ids, labels = ([np.frombuffer(v, dtype=np.int64) for v in pages.column(c).to_pylist()] for c in ("rows", "ids", "labels"))
        vectors = [np.frombuffer(v, dtype=np.int32).reshape(-1, width).astype(np.float64) for v in pages.column("vectors").to_pylist()]
        asked = _matrix(anchors.column("vector").to_pylist(), width)
        lowest, highest = score_bounds(asked, *boxes)
        for anchor, vector, low, high in zip(anchors.select(["row", "id", "label", "positives"]).to_pylist(), asked, lowest, highest):
            positives = anchor["positives"] or [{"row": None, "id": None, "score": None}]
            goals = [_Goal(-np.inf, np.inf, best) if p["score"] is None else _Goal(-(-percent * p["score"] // 100), p["score"], best) for p in positives]
            for page in np.argsort(-high, kind="stable"):
                if high[page] < min(goal.least for goal in goals):
                    break
                open_goals = [goal for goal in goals if goal.least <= high[page] and goal.most >= low[page]]
                if open_goals:
                    wanted = ((labels[page] == anchor["label"]) == same_label) & (rows[page] != anchor["row"])
                    scores = vectors[page][wanted] @ vector
                    for goal in open_goals:
                        goal.add(scores, ids[page][wanted], rows[page][wanted])
            for positive, goal in zip(positives, goals):
                out += [(anchor["row"], anchor["id"], *positive.values(), row, found, score) for score, found, row in goal.found.T.tolist()]
    return pa.Table.from_arrays([pa.array(column, pa.int64()) for column in (zip(*out) if out else [[]] * 8)], names=_FOUND)


_FOUND = ["anchor", "anchor_id", "positive", "positive_id", "positive_score", "row", "id", "score"]
_POSITIVES = "array<struct<row:bigint,id:bigint,score:bigint>>"


def _best(found: DataFrame, best: int, *keys: str | Column) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    shelf_rows: int = 8192,
    page_rows: int = 256,
    anchor_rows: int = 4096,
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    A score is the inner product with the anchor, each component ``x`` being ``floor(scale * x)``. An anchor's
    positives are the highest-scoring other rows of its label. For each of them, the
    negatives are the highest-scoring rows of other labels with at least ``least_percent`` per cent of the positive's
    score, and at most all of it. Equal scores go by ascending id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; anchors without a positive and positives without a negative have no rows. ``anchors`` says which
    rows are anchors. Rows with a null id or label take no part, nor do vectors that are
    null, hold null or non-finite parts, or are longer than 2**26 once scaled. Shorter vectors count as if they ended in zeros. A
    repeated row is a row of its own.

    Each shelf of about ``shelf_rows`` rows meets ``anchor_rows`` anchors at a time, so no task
    holds more than that, whatever the labels.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("asks"), F.col(vector_col).alias("vector"))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            vectors = [whole_numbers(v.as_py(), scale) for v in batch.column("vector")]
            yield pa.record_batch([*batch.columns[:3], pa.array(vectors, pa.binary()), pa.array([int.from_bytes(v[:4], "little", signed=True) if v else 0 for v in vectors], pa.int32())], names=["id", "label", "asks", "vector", "first"])

    rows = rows.where("id is not null and label is not null").mapInArrow(scaled, "id long, label long, asks boolean, vector binary, first int")
    rows = stored(rows.where("vector is not null").withColumn("row", F.monotonically_increasing_id()), "whole-vectors")
    count, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.octet_length("vector")) / 4, F.lit(0)).cast("int")).first()
    width = max(width, 1)

    # The row number parts equal values, so that copies do not all lie on one shelf.
    shelves = rows.repartitionByRange(-(-count // shelf_rows) or 1, "first", "row").withColumn("shelf", F.spark_partition_id())
    binaries = ", ".join(f"{name} binary" for name in ("low", "high", "rows", "ids", "labels", "vectors"))
    pages = stored(shelves.select("shelf", "row", "id", "label", "vector").mapInArrow(lambda b: _shelved(b, width, page_rows), f"shelf int, {binaries}"), "vector-pages")
    last_shelf = pages.agg(F.coalesce(F.max("shelf"), F.lit(0))).first()[0]
    blocks = -(-asking // anchor_rows) or 1
    dealt_pages = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: DataFrame, same_label: bool, best: int) -> DataFrame:
        dealt = asked.withColumns({"block": F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"), "shelf": F.explode(F.sequence(F.lit(0), F.lit(last_shelf)))})
        met = dealt_pages.groupBy("shelf", "block").cogroup(dealt.groupBy("shelf", "block"))
        return met.applyInArrow(lambda p, a: _searched(p, a, width, same_label, best, least_percent), ", ".join(f"{name} long" for name in _FOUND))

    def best_of_all(found: DataFrame, best: int, *keys: str) -> DataFrame:
        # Two steps, so that no task compares what all shelves have found for an anchor.
        return _best(_best(found.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS), best, *keys, "group"), best, *keys)

    asked = rows.where("asks").select("row", "id", "label", "vector")
    near = best_of_all(search(asked.withColumn("positives", F.lit(None).cast(_POSITIVES)), True, positives), positives, "anchor")
    near = stored(near.groupBy("anchor").agg(F.collect_list(F.struct("row", "id", "score")).alias("positives")), "positives")
    found = search(asked.join(near, F.col("row") == F.col("anchor")).drop("anchor"), False, negatives)
    return best_of_all(found, negatives, "anchor", "positive").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
