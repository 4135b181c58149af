"""Near-duplicate embeddings by an inverted multi-index, with every proposed pair checked exactly."""

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import connected_components, merge_rows
from logsift.session import stored

_GROUP = ("label", "size", "cell", "part", "other")
_LEAST_TRIALS = 20_000


def unit_vector(values: np.ndarray | None) -> np.ndarray | None:
    """The vector in double precision with length one; None if it has no direction."""
    if values is None or not len(values) or not np.isfinite(values).all() or not values.any():
        return None
    scaled = values / np.abs(values).max()
    return scaled / np.sqrt(scaled @ scaled)


def _prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = [unit_vector(np.array(v.as_py(), dtype=np.float64) if v.is_valid else None) for v in batch.column(2)]
        data = [None if u is None else u.tobytes() for u in units]
        digests = [None if d is None else xxhash.xxh3_128_digest(d) for d in data]
        sizes = [0 if u is None else len(u) for u in units]
        yield pa.record_batch([*batch.columns[:2], pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), pa.array(data, pa.binary())], names=["vec_id", "label", "size", "digest", "vector"])


def fit_codebook(rows: np.ndarray, codewords: int, rounds: int = 10) -> np.ndarray:
    """Centres of a k-means clustering that starts from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, codewords).astype(int)]
    for _ in range(rounds):
        nearest = ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        for code in np.unique(nearest):
            centres[code] = rows[nearest == code].mean(axis=0)
    return np.unique(centres, axis=0)


def _squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)
    return np.maximum(squares, 0.0)


def border_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each row to the region of each centre, as far as the border with its own region tells."""
    squares = _squared_distances(rows, centres)
    own = squares.argmin(axis=1)
    gaps = np.sqrt(_squared_distances(centres, centres))[own]
    over = squares - squares.min(axis=1, keepdims=True)
    return np.where(gaps > 0, over / np.where(gaps > 0, 2 * gaps, 1), 0.0) ** 2


def reach_for_recall(rows: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], least_cosine: float, target_recall: float) -> float:
    """How far, squared, a search must go from cell to cell to find this share of the farthest neighbours.

    The unit vectors ``rows`` get made-up neighbours at ``least_cosine``, in random
    directions; few rows get several each. Nearer neighbours lie in nearer cells. A ``target_recall`` of
    one gives the distance beyond which no neighbour can be.
    """
    if target_recall >= 1:
        # A little more than the distance of unit vectors at this cosine makes up for rounding.
        return 2 - 2 * least_cosine + 1e-9
    rows = np.repeat(rows, -(-_LEAST_TRIALS // len(rows)), axis=0)
    aside = np.random.default_rng(0).standard_normal(rows.shape)
    aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    neighbours = least_cosine * rows + np.sqrt(max(0.0, 1 - least_cosine**2)) * aside
    crossed = np.zeros(len(rows))
    half = codebooks[0].shape[1]
    for own, other, book in zip(np.split(rows, [half], axis=1), np.split(neighbours, [half], axis=1), codebooks):
        cells = border_distances(other, book).argmin(axis=1)
        crossed += border_distances(own, book)[np.arange(len(rows)), cells]
    return float(np.quantile(crossed, target_recall, method="higher"))


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Cells of the product grid in order of distance, the sum of one part from each half, up to ``reach``."""
    rows, columns = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap = [(first[rows[0]] + second[columns[0]], 0, 0)]
    while heap:
        distance, i, j = heappop(heap)
        if distance > reach:
            return
        yield int(rows[i]), int(columns[j])
        if j + 1 < len(columns):
            heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))


def _padded(data: list[bytes], width: int) -> np.ndarray:
    rows = np.zeros((len(data), width))
    for row, value in zip(rows, data):
        vector = np.frombuffer(value)
        row[: len(vector)] = vector
    return rows


def _filed(batches: Iterator[pa.RecordBatch], codebooks: tuple[np.ndarray, np.ndarray], reach: float) -> Iterator[pa.RecordBatch]:
    """For each vector, the cells that can hold a neighbour, its own cell first."""
    halves = [c.shape[1] for c in codebooks]
    for batch in batches:
        rows = _padded(batch.column("vector").to_pylist(), sum(halves))
        borders = [border_distances(part, book) for part, book in zip(np.split(rows, [halves[0]], axis=1), codebooks)]
        cells = [[a * len(codebooks[1]) + b for a, b in nearest_cells(x, y, reach)] for x, y in zip(*borders)]
        yield pa.record_batch([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], names=[*batch.schema.names, "cells"])


def _checked(batches: Iterator[pa.RecordBatch], least_cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare the visitors of each group with its residents; a group may span batches."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
        vectors = np.frombuffer(b"".join(rows.column("vector").to_pylist())).reshape(len(ids), -1)
        home = rows.column("resident").to_numpy()
        residents, visitors = np.flatnonzero(home), np.flatnonzero(~home)
        label, found = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
        for at in range(0, len(visitors), 256):
            some = visitors[at : at + 256]
            near = (vectors[some] @ vectors[residents].T >= least_cosine) & (ids[some][:, None] != ids[residents][None, :])
            found[some] = near @ copies[residents]
            a, b = np.nonzero(near)
            label = merge_rows(label, some[a], residents[b])
        out = np.flatnonzero((found > 0) | (label != np.arange(len(ids))))
        return pa.record_batch([pa.array(ids[out]), pa.array(found[out]), pa.array(ids[label[out]])], names=["id", "links", "other"])

    held, key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in _GROUP], axis=1)
        cuts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            if held and tuple(keys[start]) != key:
                yield links(pa.Table.from_batches(held))
                held = []
            key = tuple(keys[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield links(pa.Table.from_batches(held))


def near_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    least_cosine: float = 0.98,
    target_recall: float = 0.9999,
    codewords: int | None = None,
    sample_rows: int = 20_000,
    block_rows: int = 2048,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (vectors linked
    directly), ``component_id`` (the smallest id reachable over links) and
    ``kept``, true for the smallest of each component. Vectors that are null,
    empty or zero, that hold null or non-finite parts, or whose label or id is null
    link with nothing, nor do vectors of different lengths.

    Each half of the vectors has a codebook, fitted on about ``sample_rows`` vectors;
    a vector lives in the cell of its nearest codewords. It visits cells from the
    nearest outwards, as far as :func:`reach_for_recall` says that ``target_recall`` of
    the links need; with a ``target_recall`` of one it finds every link, at the price
    of many more visits. Copies are compared once, and a cell of more than
    ``block_rows`` vectors is compared in blocks.
    """
    label = F.when(F.col(id_col).isNotNull(), F.col(label_col).cast("long")).alias("label")
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), label, F.col(vector_col))
    rows = stored(rows.mapInArrow(_prepared, "vec_id long, label long, size int, digest binary, vector binary"), "unit-vectors")
    classes = rows.where("vector is not null and label is not null").groupBy("label", "size", "digest")
    classes = stored(classes.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    count, width = classes.agg(F.count("*"), F.max("size")).first()
    links = None
    if count:
        sample = classes.where(F.pmod(F.xxhash64("digest"), F.lit(1_000_000)) < int(min(1.0, sample_rows / count) * 1e6) + 1).select("digest", "vector").toArrow().sort_by("digest")
        training = _padded(sample.column("vector").to_pylist() or [np.ones(width).tobytes()], width)
        codes = min(codewords or max(4, min(sample_rows // 8, round((count / 1000) ** 0.5))), len(training))
        codebooks = tuple(fit_codebook(part, codes) for part in np.split(training, [width // 2], axis=1))
        reach = reach_for_recall(training, codebooks, least_cosine, target_recall)
        filed = stored(
            classes.mapInArrow(lambda b: _filed(b, codebooks, reach), "label long, size int, digest binary, id long, copies long, vector binary, cells array<int>"), "filed-vectors"
        )
        residents = filed.withColumn("cell", F.get("cells", F.lit(0)))
        # Written first, so that the join can spread the vectors of a full cell over tasks.
        parts = stored(residents.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts")), "cell-sizes")
        columns = ["label", "size", "cell", "id", "copies", "vector"]
        both = residents.select(*columns, F.lit(True).alias("resident")).union(filed.withColumn("cell", F.explode("cells")).select(*columns, F.lit(False)))
        own, every = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        dealt = both.join(parts, ["label", "size", "cell"]).withColumns({"own": own, "each": every})
        part, other = (F.when(F.col("resident"), F.col(a)).otherwise(F.col(b)) for a, b in (("own", "each"), ("each", "own")))
        dealt = dealt.select("label", "size", "cell", part.alias("part"), other.alias("other"), "id", "copies", "vector", "resident")
        dealt = dealt.repartition(*_GROUP).sortWithinPartitions(*_GROUP)
        links = stored(dealt.mapInArrow(lambda b: _checked(b, least_cosine), "id long, links long, other long"), "vector-links")
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    named = classes.select("label", "size", "digest", "id", "copies").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
    named = named.join(connected_components(links, "id", "other"), F.col("id") == F.col("node"), "left")
    named = named.select("label", "size", "digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.drop("vector").join(named, ["label", "size", "digest"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
