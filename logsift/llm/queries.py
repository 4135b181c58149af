"""The corpus operators applied to whole tables: one function (spark, tables_dir) -> DataFrame each."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import bpe, decontaminate, embeddings, language, packing, quality, ranking, simhash, substrings, urls, warc

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _hex_digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def rank_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents, by id, that no model is fitted on."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records, repeats as revisits, and list the records read back."""
    return warc.archive_round_trip(spark, _table(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 50-word passages of earlier ones, and a digest of what is left."""
    found = substrings.drop_repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _hex_digest(F.col("kept")).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are good and not toxic.

    A document's source is its host; its language is the section of that host.
    """
    documents = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    # Labels grow with the documents, so they are never broadcast here; only the different words of a text move.
    words = documents.select("doc_id", F.col("lang").alias("language"), quality.different_words(F.col("text")).alias("words"))
    markers = quality.marker_words(words.join(labels.hint("merge"), "doc_id"))
    hashed = documents.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("hash"))
    model = quality.fit_quality_model(hashed.join(labels.hint("merge"), "doc_id"), markers=markers)
    return quality.score_quality(documents, model, F.col("source"), F.col("lang"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in a benchmark item, and whether they make it contaminated."""
    found = decontaminate.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _hex_digest(F.array_join("items", ",")).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by url rules and by the trust of its host."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    ranks = rank_path()
    decoded = bpe.decode_ids(bpe.encode_texts(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", _hex_digest(F.col("ids")).alias("ids_sha256"), _hex_digest(F.col("decoded")).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, among those of its label."""
    return embeddings.near_vectors(_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on the documents that are not held out."""
    documents = _table(spark, tables_dir, "documents")
    model = language.fit_language_model(documents.where(~held_out()))
    found = language.identify_language(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 1024 tokens, each document closed by token 0."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = packing.pack_examples(packing.tokenised(_table(spark, tables_dir, "documents"), tokenizer, end_id=0))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their terms."""
    return ranking.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
