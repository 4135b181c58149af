"""Find benchmark passages in documents by winnowed fingerprints, then check every hit word by word."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import ascii_lower
from logsift.session import stored

WINDOW_WORDS = 13
GRAM_WORDS = 5
# A fingerprint is a hash with the position of its words below it.
_POSITION_BITS = 30
_WORD_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters a-z after lower-casing A-Z, and anything beyond ASCII; null has none."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _WORD_GAPS), lambda w: w != "")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` reads it for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hashed_grams(words: Column, gram: int, window: int) -> Column:
    """For each run of ``gram`` words its hash, with the number of its first word in the low bits."""

    def hashed(at: Column) -> Column:
        value = F.xxhash64(F.lit(window), *[F.get(words, at + i) for i in range(gram)])
        return value.bitwiseAND(F.lit(-(1 << _POSITION_BITS))) + at

    return F.transform(F.sequence(F.lit(0), F.size(words) - gram), hashed)


def winnowed(words: Column, gram: int, window: int) -> Column:
    """The least hash of ``gram`` consecutive words in each span of ``window`` words, with its position.

    Two texts that share ``window`` consecutive words share a fingerprint. A
    text of fewer words has none.
    """
    spread = window - gram + 1

    def least(hashes: Column) -> Column:
        spans = F.sequence(F.lit(1), F.size(hashes) - spread + 1)
        return F.array_distinct(F.transform(spans, lambda at: F.array_min(F.slice(hashes, at, spread))))

    def prints(own: Column) -> Column:
        hashes = _hashed_grams(own, gram, window)
        return F.when(F.size(own) >= window, _bound(hashes, least) if spread > 1 else hashes).otherwise(F.array().cast("array<long>"))

    return _bound(words, prints)


def _fingerprint_rows(texts: DataFrame, key: str, at: str, prints: Column) -> DataFrame:
    rows = texts.select(key, F.explode(prints).alias("print"))
    mask = F.lit((1 << _POSITION_BITS) - 1)
    return rows.select(key, F.shiftright("print", _POSITION_BITS).alias("hash"), F.col("print").bitwiseAND(mask).cast("int").alias(at))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Mark document words that lie in a window of a benchmark item.

    A window is ``window_words`` consecutive words of an item; an item of fewer
    words is one window, an item without words none. Returns one row per
    document: ``doc_id``, ``n_words``, ``n_hit`` and ``items``, the sorted ids (as
    strings) of the items with a window in it. Null and empty texts have no words.

    Fingerprints only propose where an item may lie in a document; a hit counts
    once its words have been compared, so collisions of hashes do no harm. What a text holds is worked out
    once for all its copies: repeated rows and null ids each keep their row.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.sha2(F.col(text_col).cast("binary"), 256).alias("digest"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), words_of(F.col(item_text_col)).alias("item_words")).where(F.size("item_words") > 0).distinct()
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    # Short items are looked up as a whole; only their lengths, fewer than a window has words, come to the driver.
    short = [r[0] for r in items.select(F.size("item_words").alias("n")).where(F.col("n") < window_words).distinct().collect()]
    gram = min(GRAM_WORDS, window_words)
    usual = F.size("item_words") >= window_words
    item_prints = _fingerprint_rows(items.where(usual), "item", "item_at", winnowed(F.col("item_words"), gram, window_words))
    document_prints = winnowed(F.col("words"), gram, window_words)
    for n in short:
        exact = items.where(F.size("item_words") == n)
        item_prints = item_prints.union(_fingerprint_rows(exact, "item", "item_at", winnowed(F.col("item_words"), n, n)))
        document_prints = F.concat(document_prints, winnowed(F.col("words"), n, n))

    worded = texts.select("doc_id", "digest", words_of(F.col("text")).alias("words"))
    met = _fingerprint_rows(worded, "digest", "doc_at", document_prints).join(item_prints, "hash")
    proposed = stored(met.groupBy("digest", "item").agg(F.collect_set(F.col("doc_at") - F.col("item_at")).alias("shifts")), "proposed-items")

    def hit_words(words: Column, item: Column, shift: Column) -> Column:
        """The numbers of the document's words in windows of the item that do occur at this shift."""
        length = F.least(F.size(item), F.lit(window_words))
        first = F.greatest(F.lit(0), -shift)
        last = F.least(F.size(item), F.size(words) - shift) - length
        starts = F.when(last >= first, F.sequence(first, F.greatest(first, last))).otherwise(F.array().cast("array<int>"))
        same = F.filter(starts, lambda s: F.slice(words, shift + s + 1, length) == F.slice(item, s + 1, length))
        return F.flatten(F.transform(same, lambda s: F.sequence(s + shift, s + shift + length - 1)))

    # Suspects grow with the documents, so they are never broadcast.
    suspects = texts.join(proposed.select("digest").distinct().hint("merge"), "digest", "left_semi").groupBy("digest").agg(F.first("text").alias("text"))
    pairs = suspects.join(proposed, "digest").join(items, "item")
    hit = _bound(words_of(F.col("text")), lambda words: F.array_distinct(F.flatten(F.transform("shifts", lambda shift: hit_words(words, F.col("item_words"), shift)))))
    found = pairs.select("digest", "item_id", hit.alias("hit")).where(F.size("hit") > 0).groupBy("digest").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")
    )
    # Written first, so that the join can spread the copies of one text over tasks.
    counted = worded.select("doc_id", "digest", F.size("words").cast("long").alias("n_words"))
    return counted.join(stored(found, "benchmark-hits"), "digest", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit") -> Column:
    """At least a twentieth of the words, and at least one, come from a benchmark."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
