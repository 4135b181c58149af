"""Stages of the corpus pipeline on rows without a language, and with null or repeated ids."""

import corpus_pipeline
from logsift.session import stored

# Made-up documents.
SCHEMA = "doc_id long, text string, lang string, n_chars int"
PASSAGE = " ".join(f"w{i}" for i in range(60))


def _documents(spark, rows):
    return spark.createDataFrame([(i, text, None, len(text or "")) for i, text in rows], SCHEMA)


def test_texts_stay_when_no_language_is_known(spark):
    docs = _documents(spark, [(1, "an ordinary text"), (2, None), (3, "12 !"), (4, "another one")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark, tmp_path):
    spark.createDataFrame([(1, " ".join(f"b{i}" for i in range(20)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    alone = "a text that nobody else has written so far"
    rows = [(None, alone), (7, "said twice under one id"), (7, "said twice under one id"), (8, PASSAGE)]
    rows += [(9, f"{start} {PASSAGE} " + " ".join(f"{start}{i}" for i in range(80))) for start in ("x", "y")]
    rows += [(None, " ".join(f"b{i}" for i in range(20)))]
    docs = _documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
    ends = [" ".join([start, *(f"{start}{i}" for i in range(80))]) for start in ("x", "y")]
    assert sorted(r["text"] for r in docs.collect()) == sorted([alone, "said twice under one id", PASSAGE, *ends])
