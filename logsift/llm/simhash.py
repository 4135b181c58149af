"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by Hamming distance."""

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import connected_components, merge_rows
from logsift.session import checkpointed, stored

HASH_SEED = 42
# Widths of the five bit blocks of a fingerprint. Two fingerprints that differ
# in at most three bits agree in two whole blocks at least.
BLOCK_BITS = (13, 13, 13, 13, 12)
MAX_DISTANCE = len(BLOCK_BITS) - 2
_CHUNK = 1 << 14


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of one text: each bit is the strict majority over the hashes of its shingles."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    ends = ends[shingle_words - 1 :] or ends[-1:]
    hash_of = xxhash.xxh64_intdigest
    ones, total = np.zeros(64, dtype=np.int64), len(ends)
    for at in range(0, total, _CHUNK):
        hashes = np.array(
            [hash_of(joined[s : e - 1], HASH_SEED) for s, e in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])],
            dtype="<u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint as a signed long, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def link_rows(prints: np.ndarray, ends: np.ndarray, max_distance: int = MAX_DISTANCE) -> np.ndarray:
    """Link each row with the rows between it and ``ends`` that differ in few bits; return each row's group.

    Fingerprints are stored as 64 bit planes, so that one machine word holds
    one bit of 64 rows. A row is compared with a whole word of rows at a time:
    the differing bits run through a two-bit carry-save counter whose overflow
    marks rows beyond the radius, and a word is abandoned once all 64 are.
    """
    n = len(prints)
    label = np.arange(n)
    words = -(-n // 64)
    bits = np.zeros((64, words * 64), dtype=np.uint8)
    bits[:, :n] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    queries = np.flatnonzero(ends > np.arange(n) + 1)
    spans = (ends[queries] - 1) // 64 - queries // 64 + 1
    done = np.concatenate([[0], np.cumsum(spans)])
    at = 0
    while at < len(queries):
        upto = max(at + 1, int(np.searchsorted(done, done[at] + _CHUNK, "right")) - 1)
        row = np.repeat(queries[at:upto], spans[at:upto])
        word = row // 64 + np.arange(len(row)) - np.repeat(done[at:upto] - done[at], spans[at:upto])
        at = upto
        ones, twos, beyond = (np.zeros(len(row), dtype=np.uint64) for _ in range(3))
        for bit in range(64):
            differs = planes[bit, word] ^ (np.uint64(0) - ((prints[row] >> np.uint64(bit)) & np.uint64(1)))
            carry = ones & differs
            ones ^= differs
            beyond |= twos & carry
            twos ^= carry
            if bit % 8 == 7:
                alive = beyond != ~np.uint64(0)
                row, word, ones, twos, beyond = (x[alive] for x in (row, word, ones, twos, beyond))
        if max_distance < 3:
            beyond |= twos if max_distance < 2 else twos & ones
            beyond |= ones if max_distance < 1 else np.uint64(0)
        near = np.unpackbits((~beyond).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        entry, lane = np.nonzero(near)
        a, b = row[entry], word[entry] * 64 + lane
        keep = (b > a) & (b < n)
        label = merge_rows(label, a[keep], b[keep])
    return label


def _near_links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Link the rows of each run of equal (key, part, other); runs may span batches."""

    def linked(rows: pa.Table) -> pa.RecordBatch:
        group = [rows.column(c).to_numpy() for c in ("key", "part", "other")]
        prints, ids = rows.column("fingerprint").to_numpy().view(np.uint64), rows.column("id").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], np.any([g[1:] != g[:-1] for g in group], axis=0)]))
        sizes = np.diff(np.append(starts, len(ids)))
        label = link_rows(prints, np.repeat(starts + sizes, sizes), max_distance)
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.record_batch([pa.array(ids[moved]), pa.array(ids[label[moved]])], names=["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(c)[batch.num_rows - 1].as_py() for c in ("key", "part", "other")]
        same = np.all([batch.column(c).to_numpy() == v for c, v in zip(("key", "part", "other"), last)], axis=0)
        cut = int(np.argmax(same))
        if cut or (held and [held[-1].column(c)[0].as_py() for c in ("key", "part", "other")] != last):
            yield linked(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield linked(pa.Table.from_batches(held))


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most ``max_distance`` bits apart.

    ``prints`` has the columns ``id`` and ``fingerprint``, each fingerprint
    once. Candidates share two of five bit blocks, which any two fingerprints
    within three bits do. A block value with more than ``block_rows`` rows is
    cut into parts, and each pair of parts is compared in a task of its own. Of
    a dense group only a spanning set of links is returned, not every pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    shifts = [0, *accumulate(BLOCK_BITS)]
    blocks = [F.shiftrightunsigned("fingerprint", s).bitwiseAND(F.lit((1 << w) - 1)) for s, w in zip(shifts, BLOCK_BITS)]
    keys = [
        F.shiftleft(blocks[i], 13) + blocks[j] + F.lit(number << 26)
        for number, (i, j) in enumerate(combinations(range(len(BLOCK_BITS)), 2))
    ]
    rows = prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    # Written first, so that the join can spread the rows of a frequent block value over tasks.
    sizes = stored(rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "block-sizes")
    rows = rows.join(sizes, "key").withColumn("parts", F.ceil(F.col("size") / block_rows).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit("part")), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own"))
    )
    rows = rows.withColumn("own", own).withColumn("with", F.explode(others))
    rows = rows.select("key", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other"), "id", "fingerprint")
    dealt = rows.repartition("key", "part", "other").sortWithinPartitions("key", "part", "other")
    return dealt.mapInArrow(lambda batches: _near_links(batches, max_distance), "a long, b long")


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = 4096,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text shorter than one shingle is one shingle. Null, empty and blank texts
    have fingerprint zero and are grouped like any other. Returns one row per
    input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id of the group. Copies are grouped before any comparison.
    A row without an id links no others; it is in the group of its fingerprint, or in none (null).
    """
    prints = checkpointed(fingerprints(documents, id_col, text_col, shingle_words))
    classes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    joined = connected_components(near_links(classes, max_distance, block_rows))
    named = classes.join(joined, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
