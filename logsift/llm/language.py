"""Language identification in two steps: first the family, then the language within it."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsift.llm.batches import in_slices
from logsift.llm.linear import fit_linear, sigmoid
from logsift.session import stored

UNDETERMINED = "und"
# Language codes (ISO 639-1) by family. A language outside this table is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("ar", "he", "mt"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
_FEATURE_BITS = 12
_CHUNK = 1 << 20


def letter_profile(text: bytes) -> np.ndarray:
    """Hashed byte trigrams of a whole text as shares, square-rooted so that the vector has length one.

    A-Z count as a-z, and all ASCII signs and white space as one space.
    """
    data = np.frombuffer(b" " + text.lower() + b" ", dtype=np.uint8)
    counts = np.zeros(1 << _FEATURE_BITS, dtype=np.int64)
    for at in range(0, len(data) - 2, _CHUNK):
        part = data[at : at + _CHUNK + 2]
        part = np.where((part >= 128) | ((part >= 97) & (part <= 122)), part, 32).astype(np.uint32)
        keys = (part[:-2] * np.uint32(65536) + part[1:-1] * np.uint32(256) + part[2:]) * np.uint32(0x9E3779B1)
        keys = keys[part[1:-1] != 32]
        counts += np.bincount(keys >> np.uint32(32 - _FEATURE_BITS), minlength=len(counts))
    return np.sqrt(counts / max(1, counts.sum()))


class LanguageModel:
    """A family step and, within each family, one support vector machine for each pair of its languages."""

    def __init__(self, profiles: np.ndarray, languages: list[str]):
        family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
        labels = np.array(languages)
        self.members: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            self.members.setdefault(family_of.get(language, language), []).append(language)
        families = np.array([family_of.get(language, language) for language in languages])
        self.families = list(self.members)
        self.family_weights = [fit_linear(profiles, families == name, hinge=False, steps=600) for name in self.families] if len(self.families) > 1 else []
        self.pair_weights = {}
        for codes in self.members.values():
            for a, b in combinations(codes, 2):
                rows = (labels == a) | (labels == b)
                self.pair_weights[a, b] = fit_linear(profiles[rows], labels[rows] == a, hinge=True)

    def predict(self, profiles: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each profile, and how sure both steps are of it, from 0 to 1."""
        x = np.hstack([profiles, np.ones((len(profiles), 1))])
        sure = np.ones((len(x), len(self.families)))
        if self.family_weights:
            sure = sigmoid(x @ np.array(self.family_weights).T)
            sure /= sure.sum(axis=1, keepdims=True)
        chosen = sure.argmax(axis=1)
        scores = sure.max(axis=1)
        out = np.empty(len(x), dtype=object)
        for number, name in enumerate(self.families):
            rows, codes = np.flatnonzero(chosen == number), self.members[name]
            votes = np.zeros((len(rows), len(codes)))
            for a, b in combinations(range(len(codes)), 2):
                for_a = sigmoid(4.0 * (x[rows] @ self.pair_weights[codes[a], codes[b]]))
                votes[:, a] += for_a
                votes[:, b] += 1.0 - for_a
            best = votes.argmax(axis=1)
            out[rows] = np.array(codes, dtype=object)[best]
            if len(codes) > 1:
                scores[rows] *= votes.max(axis=1) / (len(codes) - 1)
        return out.tolist(), scores


def _profiles(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([letter_profile(text.as_py() or b"") for text in batch.column("text")]).reshape(batch.num_rows, -1)


def _by_language(values: dict[str, int]) -> Column:
    return F.create_map(*[F.lit(v).cast(kind) for pair in values.items() for v, kind in zip(pair, ("string", "long"))])[F.col("lang")]


def fit_language_model(examples: DataFrame, text_col: str = "text", language_col: str = "lang", rows_per_language: int = 600, most_rows: int = 20_000) -> LanguageModel | None:
    """Fit on up to ``rows_per_language`` different texts of each language, those with the smallest hashes.

    With many languages each gets fewer, at least one, so that about ``most_rows`` profiles of 16 KB reach the driver.

    Every language with an example is learned, however often its texts are
    repeated. Rows without a text, a letter or a language are no examples.
    Returns None if there are no examples at all.
    """
    rows = examples.select(F.col(text_col).alias("text"), F.col(language_col).alias("lang"), F.xxhash64(text_col).alias("hash"))
    rows = rows.where(F.col("lang").isNotNull() & (F.col("lang") != UNDETERMINED) & has_letter("text"))
    hashes = stored(rows.select("lang", "hash").distinct(), "language-hashes")
    counts = hashes.groupBy("lang").agg(F.count("*").alias("n"), F.min("hash").alias("least")).collect()
    if not counts:
        return None
    rows_per_language = max(1, min(rows_per_language, most_rows // len(counts)))
    # Hashes are spread evenly, so this share of their range holds enough of them; the exact limit is then found among few.
    wanted = rows_per_language + 10 * int(rows_per_language**0.5) + 50
    limits = {r["lang"]: max(r["least"], min(2**63 - 1, 2**64 * wanted // r["n"] - 2**63)) for r in counts}
    few: dict[str, list[int]] = {}
    for row in hashes.where(F.col("hash") <= _by_language(limits)).toArrow().to_pylist():
        few.setdefault(row["lang"], []).append(row["hash"])
    limits = {lang: sorted(found)[:rows_per_language][-1] for lang, found in few.items()}
    sample = rows.where(F.col("hash") <= _by_language(limits)).groupBy("lang", "hash").agg(F.min("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            profiles = _profiles(batch).astype(np.float32)
            yield pa.record_batch([batch.column(0), pa.array([p.tobytes() for p in profiles], pa.binary())], names=["lang", "profile"])

    found = sample.select("lang", F.col("text").cast("binary")).mapInArrow(run, "lang string, profile binary").toArrow().sort_by([("lang", "ascending"), ("profile", "ascending")])
    profiles = np.frombuffer(b"".join(found.column("profile").to_pylist()), dtype=np.float32).reshape(len(found), -1)
    return LanguageModel(profiles, found.column("lang").to_pylist()) if len(profiles) else None


def has_letter(text_col: str) -> Column:
    """True for a text with a letter of any script; false for null."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify_language(documents: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text", whole_rows: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, from its whole text alone.

    A text that is null, empty or without a letter is ``und`` with score 0, as
    is every text if there is no model. With ``whole_rows`` each document comes along as the
    struct ``row``, so that it need not be joined with its language.
    """
    text = F.col(text_col).cast("binary").alias("text")
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), has_letter(text_col).alias("known"), F.struct("*").alias("row") if whole_rows else text)
    columns = StructType().add("doc_id", "long").add("lang_pred", "string").add("score", "double")
    if whole_rows:
        columns.add(rows.schema["row"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            known = np.flatnonzero(batch.column("known").to_numpy(zero_copy_only=False)) if model else []
            languages, scores = np.full(batch.num_rows, UNDETERMINED, dtype=object), np.zeros(batch.num_rows)
            if len(known):
                texts = batch.column("row").field(text_col).cast(pa.binary()) if whole_rows else batch.column("text")
                languages[known], scores[known] = model.predict(_profiles(pa.record_batch([texts.take(pa.array(known))], names=["text"])))
            found = [batch.column("doc_id"), pa.array(languages.tolist(), pa.string()), pa.array(scores)]
            if whole_rows:
                found.append(batch.column("row"))
            yield pa.record_batch(found, names=columns.names)

    return rows.mapInArrow(run, columns)
