"""Removal of word passages that already occur in an earlier document.

A window is a fixed number of consecutive words. Each window is filed under its
minimiser, the least hash among the short word runs inside it. Neighbouring
windows mostly share their minimiser, so they travel together as one packed
string (a super-k-mer) instead of one string per window. Windows that are
equal have equal minimisers, so each bucket can be settled on its own.
"""

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.batches import in_slices
from logsift.session import stored

WINDOW_WORDS = 50
MINIMISER_WORDS = 16
BUCKET_ROWS = 4096


def super_kmers(words: list[bytes], window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each stretch of windows that share a minimiser."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    runs = np.zeros(len(words) - run + 1, dtype=np.uint64)
    for i in range(run):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)]
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(29)
    width, least = 1, runs
    wanted = window - run + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[starts].view(np.int64), starts.astype(np.int32), np.diff(np.append(starts, len(least))).astype(np.int32)


def _minimisers(batches: Iterator[pa.RecordBatch], window: int, run: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        found = [super_kmers((text.as_py() or b"").split(), window, run) for text in batch.column("text")]
        owners = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        columns = [np.concatenate([f[i] for f in found]) for i in range(3)] if found else [[], [], []]
        yield pa.record_batch(
            [
                pa.array(columns[0], pa.int64()),
                *(batch.column(c).take(pa.array(owners, pa.int64())) for c in ("doc_id", "version")),
                pa.array(columns[1], pa.int32()),
                pa.array(columns[2], pa.int32()),
            ],
            names=["minimiser", "doc_id", "version", "start", "count"],
        )


def _packed(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Cut the listed super-k-mers out of each text."""
    for batch in in_slices(batches):
        keys, crowded, docs, versions, starts, strings = [], [], [], [], [], []
        for doc_id, version, text, spans in zip(*(batch.column(i).to_pylist() for i in range(4))):
            words = text.split()
            for span in spans:
                keys.append(span["minimiser"])
                crowded.append(span["crowded"])
                docs.append(doc_id)
                versions.append(version)
                starts.append(span["start"])
                strings.append(b" ".join(words[span["start"] : span["start"] + span["count"] + window - 1]))
        yield pa.record_batch(
            [
                pa.array(keys, pa.int64()),
                pa.array(crowded, pa.bool_()),
                pa.array(docs, pa.int64()),
                pa.array(versions, pa.int64()),
                pa.array(starts, pa.int32()),
                pa.array(strings, pa.binary()),
            ],
            names=["minimiser", "crowded", "doc_id", "version", "start", "packed"],
        )


def _window_texts(packed: bytes, window: int) -> list[bytes]:
    ends = list(accumulate(len(w) + 1 for w in packed.split(b" ")))
    return [packed[s : e - 1] for s, e in zip([0, *ends], ends[window - 1 :])]


def repeated_windows(rows: list[tuple[int, int, int, bytes]], window: int) -> Iterator[tuple[int, int, int, int]]:
    """Of one bucket's (doc_id, version, start, packed), the windows that a smaller doc_id has too, as (doc_id, version, start, count)."""
    places: dict[bytes, list[tuple[int, int, int]]] = defaultdict(list)
    for doc_id, version, start, packed in rows:
        places[packed].append((doc_id, version, start))
    first = {packed: min(at)[0] for packed, at in places.items()}
    windows = {packed: _window_texts(packed, window) for packed in places}
    covered: dict[bytes, list[int]] = defaultdict(list)
    if len(places) > 1:
        order = sorted((text, first[packed], number, packed) for packed, texts in windows.items() for number, text in enumerate(texts))
        before, owner = None, 0
        for text, doc_id, number, packed in order:
            if text != before:
                before, owner = text, doc_id
            elif doc_id > owner:
                covered[packed].append(number)
    for packed, at in places.items():
        for doc_id, version, start in at:
            if doc_id > first[packed]:
                yield doc_id, version, start, len(windows[packed])
            else:
                for number in covered[packed]:
                    yield doc_id, version, start + number, 1


def _settle(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Settle each bucket of rows sorted by minimiser; a bucket may span batches.

    Rows of crowded buckets are not gathered: each of their windows leaves with
    its digest, still to be compared.
    """

    def out(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=["doc_id", "version", "start", "count", "digest"])

    key, bucket = None, []
    for batch in batches:
        found: list[tuple] = []
        for minimiser, crowded, doc_id, version, start, packed in zip(*(batch.column(i).to_pylist() for i in range(6))):
            if crowded:
                found += ((doc_id, version, start + i, 1, sha256(w).digest()) for i, w in enumerate(_window_texts(packed, window)))
                continue
            if minimiser != key:
                found += ((*repeat, None) for repeat in repeated_windows(bucket, window))
                key, bucket = minimiser, []
            bucket.append((doc_id, version, start, packed))
        yield out(found)
    yield out([(*repeat, None) for repeat in repeated_windows(bucket, window)])


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        totals, removed, texts = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or b"").split()
            totals.append(len(words))
            if spans.is_valid and len(spans):
                starts, counts = (spans.values.field(i).to_numpy() for i in range(2))
                edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + counts + window - 1, minlength=len(words) + 1)
                keep = np.cumsum(edges)[:-1] == 0
                words = [words[i] for i in np.flatnonzero(keep)]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.record_batch([batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary())], names=["doc_id", "n_words", "n_removed", "kept"])


def drop_repeated_passages(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    minimiser_words: int = MINIMISER_WORDS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Remove every word inside a window that also starts in a document with a smaller id.

    Words are runs of anything but ASCII white space, compared as they are.
    All windows are judged on the input texts. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that stay,
    joined by single spaces. Null and empty texts, and texts shorter than a
    window, lose nothing; an id that is null makes a row keep all its words.
    Rows that repeat an id are each judged by their own text, and take nothing from each other.

    First a census lists in which documents each minimiser occurs. Text is only
    sent to a bucket for minimisers found in two documents or more. A bucket of
    more than ``bucket_rows`` strings is never gathered: its windows are
    compared by a grouped minimum over their SHA-256 digests instead.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    # Tells apart the texts of rows that repeat an id.
    texts = texts.select("doc_id", F.xxhash64("text").alias("version"), "text")
    filed = texts.where("doc_id is not null").mapInArrow(
        lambda b: _minimisers(b, window_words, minimiser_words), "minimiser long, doc_id long, version long, start int, count int"
    )
    filed = stored(filed, "passage-minimisers")
    census = filed.groupBy("minimiser").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("rows"))
    # Tables of one row a key are written before a join, which can then spread a frequent key's rows over tasks.
    shared = stored(census.where("least < most").select("minimiser", (F.col("rows") > bucket_rows).alias("crowded")), "shared-minimisers")
    spans = filed.join(shared, "minimiser").groupBy("doc_id", "version").agg(F.collect_list(F.struct("minimiser", "crowded", "start", "count")).alias("spans"))
    packed = (
        texts.join(spans, ["doc_id", "version"])
        .select("doc_id", "version", "text", "spans")
        .mapInArrow(lambda b: _packed(b, window_words), "minimiser long, crowded boolean, doc_id long, version long, start int, packed binary")
    )
    spread = F.when(F.col("crowded"), F.xxhash64("doc_id", "start")).otherwise(F.col("minimiser"))
    buckets = packed.repartition(spread).sortWithinPartitions("minimiser")
    found = stored(buckets.mapInArrow(lambda b: _settle(b, window_words), "doc_id long, version long, start int, count int, digest binary"), "passage-repeats")

    crowd = found.where("digest is not null")
    owners = stored(crowd.groupBy("digest").agg(F.min("doc_id").alias("owner")), "passage-owners")
    later = crowd.join(owners, "digest").where("doc_id > owner").select("doc_id", "version", "start", "count")
    repeats = found.where("digest is null").select("doc_id", "version", "start", "count").union(later)
    covered = repeats.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    judged = texts.join(covered, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
    kept = judged.mapInArrow(lambda b: _kept(b, window_words), "doc_id long, n_words long, n_removed long, kept binary")
    return kept.withColumn("kept", F.col("kept").cast("string"))
