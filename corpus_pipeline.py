"""Clean a document corpus and encode it for training.

Each stage takes (spark, docs, sf_dir) and works on all documents that the stage
before it kept. The stages but the last return the columns of ``documents`` and
``row_id``, a key of their own: ``doc_id`` may be null or repeated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import bpe, decontaminate, language, queries, simhash, substrings
from logsift.session import stored


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row_id`` in the order of ``doc_id``, nulls last; written, so that it stays the same."""
    if "row_id" in docs.columns:
        return docs
    in_order = docs.withColumn("row_id", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "row_id")
    return stored(in_order.withColumn("row_id", F.monotonically_increasing_id()), "numbered-documents")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a text in any language. Without examples to learn languages from, any text with a letter stays."""
    docs = with_row_ids(docs)
    model = language.fit_language_model(docs.where(~queries.held_out()))
    if model is None:
        return docs.where(language.has_letter("text"))
    found = language.identify_language(docs, model, id_col="row_id", whole_rows=True)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    docs = with_row_ids(docs)
    first = simhash.near_duplicates(docs, id_col="row_id").where("doc_id = component_id")
    return docs.join(first.select(F.col("doc_id").alias("row_id")), "row_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; drop documents with nothing left. Others keep their text as it is."""
    docs = with_row_ids(docs)
    found = substrings.drop_repeated_passages(docs, id_col="row_id").where("n_removed > 0").select(F.col("doc_id").alias("row_id"), "kept")
    cut = docs.join(found, "row_id", "left").where("kept is null or kept <> ''")
    cut = cut.withColumns({"text": F.coalesce("kept", "text"), "n_chars": F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(F.char_length("kept"))})
    return cut.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    docs = with_row_ids(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.find_contamination(docs, benchmark, id_col="row_id").where(decontaminate.contaminated())
    return docs.join(found.select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document left, as little-endian unsigned 32-bit integers."""
    return bpe.encode_texts(docs, queries.rank_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
