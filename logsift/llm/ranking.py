"""Rank documents for text queries by reading impact-sorted lists, without looking any document up.

Each term of a query has a list of the documents that hold it, highest impact
first. All lists are read from the top, a block at a time. What has been read of
a document is the lower end of its score; what the unread rest of the other lists
can add at most is the upper end. Reading stops once the best documents are
certain and both ends of each of their scores meet.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.batches import in_slices
from logsift.session import stored

_FIRST_READ = 64
_MERGE_GROUPS = 64
# A-Z in lower case; digits, letters and all bytes beyond ASCII as they are; anything else is a gap.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters (in lower case), digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term that ``holding`` of all ``documents`` contain says about one of them."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term adds to a document's score: more for each occurrence, but ever less, and less in long documents."""
    slowing = 75 + 25 * lengths * documents // terms
    return weights * (1_000_000_000 * counts // (1000 * counts + 12 * slowing))


def resolved_scores(lists: list[tuple[np.ndarray, np.ndarray]], size: int, best: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """All of the documents 0 to ``size`` - 1 that are among the ``best`` and score ``floor`` at least, with exact scores.

    A list holds documents and their impacts, highest first. Documents with a
    score equal to the last one's are returned too, and perhaps some others.
    """
    lower, read, step = np.zeros(size, dtype=np.int64), 0, _FIRST_READ
    while True:
        for documents, values in lists:
            lower[documents[read : read + step]] += values[read : read + step]
        read, step = read + step, 4 * step
        open_lists = [(documents, values[read]) for documents, values in lists if read < len(values)]
        upper = lower + sum(int(most) for _, most in open_lists)
        for documents, most in open_lists:
            upper[documents[:read]] -= most
        least = max(floor, int(np.partition(lower, -best)[-best])) if size >= best else floor
        able = np.flatnonzero(upper >= least)
        if np.array_equal(upper[able], lower[able]):
            return able, lower[able]


def _counted(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document its number of terms, and which terms of the queries it holds how often."""
    for batch in in_slices(batches):
        lengths, held, counts = [], [], []
        for text in batch.column(1):
            terms = terms_of(text.as_py() or b"")
            found = Counter(map(numbers.get, terms))
            found.pop(None, None)
            lengths.append(len(terms))
            held.append(np.fromiter(found.keys(), np.int32, len(found)).tobytes())
            counts.append(np.fromiter(found.values(), np.int32, len(found)).tobytes())
        columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(held, pa.binary()), pa.array(counts, pa.binary())]
        yield pa.record_batch(columns, names=["doc_id", "length", "terms", "counts"])


def _holders(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, dtype=np.int64)
    for batch in batches:
        total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.int32), minlength=size)
    held = np.flatnonzero(total)
    yield pa.record_batch([pa.array(held, pa.int32()), pa.array(total[held])], names=["term", "holding"])


def _ranked(batches: Iterator[pa.RecordBatch], queries: list[dict[int, int]], weights: np.ndarray, documents: int, terms: int, best: int) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each query; each batch is read with the bar that those before it have set."""
    top = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in queries]
    for batch in batches:
        ids, nameless = batch.column("doc_id").fill_null(0).to_numpy(), batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
        held = [np.frombuffer(v, dtype=np.int32) for v in batch.column("terms").to_pylist()]
        term, rows = np.concatenate(held), np.repeat(np.arange(len(held)), [len(h) for h in held])
        counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), dtype=np.int32).astype(np.int64)
        value = impacts(weights[term], counts, batch.column("length").to_numpy()[rows], documents, terms)
        order = np.lexsort((-value, term))
        term, rows, value = term[order], rows[order], value[order]
        starts = np.searchsorted(term, np.arange(len(weights) + 1))
        for number, query in enumerate(queries):
            old = top[number]
            floor = int(old[1][-1]) if len(old[1]) == best else 1
            lists = [(rows[starts[t] : starts[t + 1]], times * value[starts[t] : starts[t + 1]]) for t, times in query.items() if starts[t] < starts[t + 1]]
            found, scores = resolved_scores(lists, len(ids), best, floor)
            if len(found):
                new = [np.concatenate(pair) for pair in zip(old, (ids[found], scores, nameless[found]))]
                first = np.lexsort((new[0], new[2], -new[1]))[:best]
                top[number] = tuple(part[first] for part in new)
    sizes = [len(scores) for _, scores, _ in top]
    if sum(sizes):
        ids, scores, nameless = (np.concatenate(parts) for parts in zip(*top))
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(top)), sizes), pa.int32()), pa.array(ids, mask=nameless), pa.array(scores)], names=["query", "doc_id", "score"])


def _first_of_each(rows: DataFrame, best: int, *keys: str | Column) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    best: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """The ``best`` documents for each query by the terms they share: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Rare terms count more, and so do repeats in a query. Equal scores go by ascending ``doc_id``, null ids last. Only
    scores above zero are listed, so queries and documents that are null or have no terms do not appear. A query
    that is repeated with the same text is ranked once; documents that are repeated each have a rank.

    Documents are ranked where they lie, a batch at a time; only the best of each task are
    compared. Queries are worked through in blocks of about ``block_bytes`` of text, each with one pass
    over the documents, so any number of them will do.
    """
    asked = queries.select(F.col(query_col).alias("item_id"), F.col(query_text_col).cast("binary").alias("text")).where("text is not null").distinct()
    asked = stored(asked.withColumn("block_key", F.xxhash64("item_id", "text")), "queries")
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    results = []
    for block in range(blocks):
        part = asked.where(F.pmod("block_key", F.lit(blocks)) == block).select("item_id", "text").toArrow()
        counted = [Counter(terms_of(text)) for text in part.column("text").to_pylist()]
        numbers = {term: number for number, term in enumerate(sorted(set().union(*counted)))}
        wanted = [{numbers[term]: times for term, times in terms.items()} for terms in counted]
        results.append(_rank_block(texts, part.column("item_id"), wanted, numbers, best))
    ranked = results[0]
    for other in results[1:]:
        ranked = ranked.union(other)
    return ranked


def _rank_block(texts: DataFrame, items: pa.ChunkedArray, wanted: list[dict[int, int]], numbers: dict[bytes, int], best: int) -> DataFrame:
    spark, size = texts.sparkSession, len(numbers)
    held = stored(texts.mapInArrow(lambda b: _counted(b, numbers), "doc_id long, length long, terms binary, counts binary"), "term-counts")
    documents, terms = held.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = held.select("terms").mapInArrow(lambda b: _holders(b, size), "term int, holding long").groupBy("term").agg(F.sum("holding").alias("holding")).toArrow()
    weights = np.zeros(size, dtype=np.int64)
    weights[holding.column("term").to_numpy()] = [term_weight(documents, n) for n in holding.column("holding").to_pylist()]
    found = held.where(F.octet_length("terms") > 0).mapInArrow(lambda b: _ranked(b, wanted, weights, documents, terms, best), "query int, doc_id long, score long")
    # Two steps, so that no task compares the best of all others for a query.
    found = _first_of_each(found.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS), best, "query", "group")
    found = _first_of_each(found, best, "query")
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(items)), pa.int32()), "item_id": items}))
    return found.join(names, "query").select("item_id", "rank", "doc_id", "score")
