"""Document operators on small texts, against brute force, and on odd rows."""

import base64
import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from logsift.llm import bpe, decontaminate, language, quality, queries, simhash, substrings

# Made-up documents: copies, near copies, shared passages, odd and empty texts.
PASSAGE = " ".join(f"w{i}" for i in range(60))
TEXTS = [
    PASSAGE,
    PASSAGE,
    f"before it {PASSAGE} after it",
    f"{PASSAGE} another end " + "x y z " * 40,
    None,
    "",
    " \n\t ",
    "one",
    "ONE",
    "to be " * 400,
    "so to be " * 400,
    "Ünï cödé 日本語 😀 it's",
    "a\x1cb  c \n d",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "de" if i % 2 else "en", "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fingerprint string")


def _ascii_words(text):
    return (text or "").encode().split()


def test_fingerprints_and_groups_match_brute_force(documents):
    def expected(text):
        words = [w.lower() for w in _ascii_words(text)]
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [expected(text) for text in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    for block_rows in (4096, 1):
        found = {r["doc_id"]: r for r in simhash.near_duplicates(documents, block_rows=block_rows).collect()}
        assert [int(found[i]["fingerprint"], 16) for i in range(len(TEXTS))] == prints
        assert [found[i]["component_id"] for i in range(len(TEXTS))] == group


def test_bit_planes_find_every_close_pair_and_no_other():
    random = np.random.default_rng(5)
    prints = random.integers(0, 2**64, 300, dtype=np.uint64)
    for i in range(1, 300, 2):
        flips = sum(1 << int(bit) for bit in random.choice(64, 1 + i % 6, replace=False))
        prints[i] = prints[i - 1] ^ np.uint64(flips)
    for radius in range(4):
        label = simhash.link_rows(prints, np.full(300, 300), radius)
        for i in range(1, 300, 2):
            assert (label[i] == label[i - 1]) == (int(prints[i] ^ prints[i - 1]).bit_count() <= radius)


def test_repeated_passages_match_brute_force(documents):
    window, seen, expected = 50, {}, {}
    for i, text in enumerate(TEXTS):
        words = _ascii_words(text)
        starts = range(len(words) - window + 1)
        gone = {k for s in starts if seen.get(tuple(words[s : s + window]), i) < i for k in range(s, s + window)}
        for s in starts:
            seen.setdefault(tuple(words[s : s + window]), i)
        expected[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    for bucket_rows in (4096, 1):
        found = substrings.drop_repeated_passages(documents, bucket_rows=bucket_rows).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == expected


def test_rows_that_repeat_an_id_or_have_none(spark):
    # Made-up rows: document 2 has two texts, one of them twice, and two rows have no id.
    own = " ".join(f"v{i}" for i in range(70))
    rows = [(1, PASSAGE), (2, own), (2, f"{own[:3]} {PASSAGE}"), (2, own), (3, f"{PASSAGE} {own}"), (None, PASSAGE), (None, "only here")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for bucket_rows in (4096, 1):
        found = substrings.drop_repeated_passages(table, bucket_rows=bucket_rows).collect()
        removed = sorted(((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found))
        assert removed == [(0, 2, 0), (0, 60, 0), (1, 60, 0), (2, 61, 60), (2, 70, 0), (2, 70, 0), (3, 130, 130)]
    groups = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in simhash.near_duplicates(table.where("doc_id is null or doc_id <> 3")).collect())
    assert groups[:2] == [(0, 0), (0, 1)] and len(groups) == 6


def test_contamination_matches_brute_force(spark, documents):
    items = [(1, " ".join(f"W{i}" for i in range(20, 40))), (2, "to be"), (3, None), (4, "??"), (5, "w1 w2 " + "w9 " * 12), (6, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        own = words(text)
        for s in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[s : s + 13]), set()).add(str(item))
    found = {r["doc_id"]: r for r in decontaminate.find_contamination(documents, benchmark).collect()}
    for i, text in enumerate(TEXTS):
        own, hit, names = words(text), set(), set()
        for window, ids in windows.items():
            for s in range(len(own) - len(window) + 1):
                if tuple(own[s : s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    names |= ids
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(own), len(hit), sorted(names))


def test_long_items_repeated_rows_and_null_ids_keep_every_row(spark):
    words = [f"w{i}" for i in range(40_000)]
    copied = " ".join(words[100:160])
    rows = [(1, copied), (1, copied), (None, copied), (None, "other words"), (2, " ".join(words)), (2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    benchmark = spark.createDataFrame([("long", " ".join(words)), ("long", " ".join(words)), (None, "zzz")], "item_id string, text string")
    found = [tuple(r) for r in decontaminate.find_contamination(table, benchmark).collect()]
    assert sorted(found, key=str) == sorted([(1, 60, 60, ["long"])] * 2 + [(None, 60, 60, ["long"]), (None, 2, 0, []), (2, 40_000, 40_000, ["long"]), (2, 0, 0, [])], key=str)


def test_token_ids_match_the_library_and_decode_to_the_text(documents):
    path = queries.rank_path()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.decode_ids(bpe.encode_texts(documents, path), path).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode() and row["n_tokens"] * 4 == len(row["ids"])


def test_languages_of_held_out_documents(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language.fit_language_model(table.where(~queries.held_out()), rows_per_language=200)
    found = language.identify_language(table.where(queries.held_out()), model).join(table, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_texts_without_letters_have_no_language(documents):
    model = language.fit_language_model(documents)
    found = {r["doc_id"]: r for r in language.identify_language(documents, model).collect()}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {4, 5, 6}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    whole = language.identify_language(documents, model, whole_rows=True)
    assert {r["doc_id"]: r["lang_pred"] for r in whole.collect()} == {i: r["lang_pred"] for i, r in found.items()}
    assert sorted(whole.select("row.*").collect(), key=lambda r: r["doc_id"]) == sorted(documents.collect(), key=lambda r: r["doc_id"])


def test_many_languages_share_a_bounded_sample(spark):
    # Made-up languages, each with ten texts of its own words.
    rows = [(f"word{chr(97 + n % 26)}{chr(97 + n // 26)} and line {i}", f"l{n}") for n in range(40) for i in range(10)]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), most_rows=80)
    assert sorted(code for codes in model.members.values() for code in codes) == sorted({lang for _, lang in rows})


def test_a_language_of_few_texts_often_repeated_is_learned(spark):
    # Made-up sentences: one language has many different texts, the other copies of one.
    many = [(f"the house number {i} stands by the river and the road", "en") for i in range(60)]
    copies = [("das haus steht neben dem fluss und der strasse", "de")] * 300
    table = spark.createDataFrame(many + copies, "text string, lang string").withColumn("doc_id", F.monotonically_increasing_id())
    model = language.fit_language_model(table, rows_per_language=1)
    assert sorted(code for codes in model.members.values() for code in codes) == ["de", "en"]
    found = language.identify_language(table, model).join(table, "doc_id")
    assert found.where("lang <> lang_pred").count() == 0


def test_quality_keeps_good_held_out_documents_and_drops_bad_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    known = table.join(labels, "doc_id")
    model = quality.fit_quality_model(known.where(~queries.held_out()))
    found = quality.score_quality(known.where(queries.held_out()), model, F.col("source"), F.col("lang")).join(labels, "doc_id")
    kept = {r["good"]: r["kept"] for r in found.groupBy("good").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert kept[True] > 0.98 and kept[False] < 0.1


def test_marker_words_of_a_rare_language_are_found_beyond_the_sample(spark):
    # Made-up texts: a hundredth of them is Spanish, and half of those hold a word that marks them as bad.
    rows = [(f"plain words number {i}", True, "en") for i in range(3960)]
    rows += [(f"palabras {'feas' if i % 2 else 'buenas'} numero {i}", i % 2 == 0, "es") for i in range(40)]
    table = spark.createDataFrame(rows, "text string, good boolean, lang string")
    assert quality.fit_quality_model(table, sample_rows=400).markers == {b"feas"}
    words = table.select("good", F.col("lang").alias("language"), quality.different_words(F.col("text")).alias("words"))
    assert quality.marker_words(words) == {b"feas"}


def test_empty_tables_give_empty_results(documents):
    none, path = documents.limit(0), queries.rank_path()
    assert language.fit_language_model(none) is None and quality.fit_quality_model(none.withColumn("good", F.lit(True))) is None
    results = [
        simhash.near_duplicates(none),
        substrings.drop_repeated_passages(none),
        decontaminate.find_contamination(none, none.withColumnRenamed("doc_id", "item_id")),
        bpe.encode_texts(none, path),
        language.identify_language(none, None),
        quality.score_quality(none, None, F.lit("a"), F.lit("b")),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_digest_of_kept_words(spark, data_root):
    row = queries.repeated_passages(spark, os.path.join(data_root, "sf0.001")).where("n_words = 0").first()
    assert row is None or row["kept_sha256"] == hashlib.sha256(b"").hexdigest()
