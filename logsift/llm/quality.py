"""Document quality: a text classifier whose verdict is tempered by the record of the site and its sections."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.linear import fit_linear
from logsift.session import stored

_EDGES = b".,;:!?\"'()[]"


def text_signs(text: bytes, markers: frozenset[bytes]) -> list[float]:
    """What the form of a text says: its signs, capitals, digits, repeats, word lengths and marker words."""
    data, words = np.frombuffer(text, dtype=np.uint8), text.split()
    if not words:
        return [0.0] * 8 + [1.0]
    kinds = np.bincount(data, minlength=256)
    letters, upper, digits = kinds[97:123].sum() + kinds[128:].sum(), kinds[65:91].sum(), kinds[48:58].sum()
    signs = len(data) - letters - upper - digits - kinds[32] - kinds[9:14].sum()
    lowered = set(text.lower().split())
    found = sum(word.strip(_EDGES) in markers for word in lowered) if markers else 0
    return [
        signs / len(data),
        upper / len(data),
        digits / len(data),
        sum(a == b for a, b in zip(words, words[1:])) / len(words),
        len(lowered) / len(words) ** 0.9,
        min(30.0, len(data) / len(words)),
        float(np.log1p(len(words))),
        float(min(found, 3)),
        0.0,
    ]


@dataclass(frozen=True)
class QualityModel:
    markers: frozenset[bytes]
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, signs: np.ndarray) -> np.ndarray:
        return np.hstack([(signs - self.centre) / self.scale, np.ones((len(signs), 1))]) @ self.weights


def different_words(text: Column) -> Column:
    """The different words of a text in lower case, joined by spaces: all that counting words needs of it."""
    return F.array_join(F.array_distinct(F.split(F.lower(text), r"[\s.,;:!?\"'()\[\]]+")), " ")


def marker_words(examples: DataFrame, least_documents: int = 10, least_share: float = 0.8, least_evidence: float = 9.0) -> frozenset[bytes]:
    """Words that stand almost only in bad examples, chosen for each ``language`` on its own.

    ``examples`` has ``good``, ``language`` and ``words``, the :func:`different_words` of a text.
    ``least_evidence`` bounds the chance, as a negative logarithm, that a word
    of the language meets so many bad examples by luck. Where most examples of a
    language are bad, luck is taken to be even.
    """
    # The empty word stands for every example of a language.
    rows = examples.where("words is not null and good is not null").select("good", F.coalesce(F.col("language").cast("string"), F.lit("")).alias("language"), "words")
    words = rows.select("good", "language", F.explode(F.array_union(F.array(F.lit("")), F.split("words", " "))).alias("word"))
    counts = words.groupBy("language", "word").agg(F.count("*").alias("n"), F.count_if(~F.col("good")).alias("bad"))
    counts = stored(counts.where(F.col("n") >= least_documents).withColumn("share", F.col("bad") / F.col("n")), "word-counts")
    usual = counts.where("word = ''").select("language", F.least(F.greatest("share", F.lit(1e-6)), F.lit(0.5)).alias("usual"))
    telling = counts.where((F.col("word") != "") & (F.col("share") >= least_share)).join(usual, "language")
    rest = 1 - F.col("share")
    evidence = F.col("share") * F.log(F.col("share") / F.col("usual")) + rest * F.log(F.greatest(rest, F.lit(1e-9)) / (1 - F.col("usual")))
    return frozenset(r["word"].encode() for r in telling.where(F.col("n") * evidence >= least_evidence).select("word").distinct().collect())


def fit_quality_model(examples: DataFrame, sample_rows: int = 10_000, markers: frozenset[bytes] | None = None) -> QualityModel | None:
    """Fit on rows with ``text`` and a boolean ``good``; None if there are none.

    If ``examples`` is a join, let it bring ``hash``, the xxhash64 of the text, from
    the side of the texts: then only the texts that are chosen move.

    The weights are fitted on about ``sample_rows`` different texts, those with the smallest
    hashes; a text with several verdicts counts as most of them say. ``markers`` are :func:`marker_words`; if not given, they are counted in
    all rows, taken as one language.
    """
    hashed = examples if "hash" in examples.columns else examples.withColumn("hash", F.xxhash64("text"))
    rows = hashed.where("text is not null and good is not null").select("text", "good", "hash")
    # Hashes are spread evenly, so this share of their range holds about as many as are wanted.
    limit = min(2**63 - 1, 2**64 * sample_rows // max(1, rows.select("hash").distinct().count()) - 2**63)
    sample = rows.where(F.col("hash") <= limit).groupBy("hash").agg(F.min("text").alias("text"), (F.avg(F.col("good").cast("int")) >= 0.5).alias("good"))
    if markers is None:
        markers = marker_words(rows.select("good", F.lit("").alias("language"), different_words(F.col("text")).alias("words")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = [text_signs(text, markers) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(signs, pa.list_(pa.float64()))], names=["good", "signs"])

    found = sample.select("good", F.col("text").cast("binary")).mapInArrow(run, "good boolean, signs array<double>").toArrow()
    if not len(found):
        return None
    signs = np.array(found.column("signs").to_pylist())
    order = np.lexsort(signs.T)
    signs, good = signs[order], found.column("good").to_numpy()[order].astype(bool)
    centre, scale = signs.mean(axis=0), signs.std(axis=0) + 1e-3
    return QualityModel(markers, centre, scale, fit_linear((signs - centre) / scale, good, hinge=False, penalty=1e-5, steps=1000))


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _shrunk(prior: Column, strength: float) -> Column:
    return (strength * prior + F.col("good")) / (strength + F.col("n"))


def _prior_strength(groups: DataFrame, centre: Column) -> float:
    """How many documents the prior of a group weighs, by how far groups differ beyond chance."""
    gap = (F.col("good") / F.col("n") - centre) ** 2
    chance = centre * (1 - centre)
    found = groups.agg(F.sum(F.col("n") * gap), F.sum(chance), F.sum(F.col("n") * chance)).first()
    spread, by_chance, full = (float(v or 0.0) for v in found)
    return min(1e6, max(1.0, full / max(1e-9, spread - by_chance)))


def score_quality(
    documents: DataFrame,
    model: QualityModel | None,
    host: Column,
    path: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_quality: float = 0.2,
) -> DataFrame:
    """The probability that each document is good: ``doc_id``, ``host``, ``path``, ``evidence``, ``quality`` and ``keep``.

    ``evidence`` is the log odds of the text alone. The mean verdict of each host
    is shrunk towards that of all documents, and the mean of each path on it
    towards its host's; how strongly is learned from how much hosts and paths
    differ, so a site with few documents hardly moves the result. Null hosts and
    paths are groups of their own. A text without words is never kept. Without a
    model every text counts as even.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(3).to_pylist()]
            odds = model.log_odds(np.array([text_signs(text, model.markers) for text in texts])) if model and texts else np.zeros(len(texts))
            odds = np.clip(np.where([bool(text.strip()) for text in texts], odds, -30.0), -30.0, 30.0)
            yield pa.record_batch([*batch.columns[:3], pa.array(odds)], names=["doc_id", "host", "path", "evidence"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), host.cast("string").alias("host"), path.cast("string").alias("path"), F.col(text_col).cast("binary").alias("text"))
    scored = stored(rows.mapInArrow(run, "doc_id long, host string, path string, evidence double"), "quality-evidence")
    likely = 1 / (1 + F.exp(-F.col("evidence")))
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(likely).alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    overall = F.lit(min(1 - 1e-6, max(1e-6, float(total[0] or 0.0) / max(1, total[1] or 0))))
    hosts = hosts.select(F.col("host").alias("of_host"), _shrunk(overall, _prior_strength(hosts, overall)).alias("host_share"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    path_share = _shrunk(F.col("host_share"), _prior_strength(paths, F.col("host_share")))
    paths = paths.select("of_host", F.col("path").alias("of_path"), path_share.alias("path_share"))
    joined = scored.join(paths, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(F.col("path_share")) - _log_odds(overall))))
    return joined.select("doc_id", "host", "path", "evidence", quality.alias("quality"), ((quality >= least_quality) & (F.col("evidence") > -30)).alias("keep"))
