"""Ranking by impact-sorted lists, against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from logsift.llm import ranking

_TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")


def _terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in _TERM.findall(text or ""))


def _expected(documents, items, best):
    counted = [(key, _terms(text)) for key, text in documents]
    held = [(key, terms, terms.total()) for key, terms in counted if terms]
    total, holding = sum(n for _, _, n in held), Counter(t for _, terms, _ in held for t in terms)
    out = []
    for item, text in dict.fromkeys(items):
        scores = []
        for key, terms, n in held:
            m = 75 + 25 * n * len(held) // total
            score = 0
            for term, times in _terms(text).items():
                if term in terms:
                    weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[term] + 1)))
                    score += times * weight * (10**9 * terms[term] // (1000 * terms[term] + 12 * m))
            if score > 0:
                scores.append((-score, key is None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:best], 1)]
    return sorted(out, key=str)


def _found(spark, documents, items, **settings):
    texts = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(5)
    asked = spark.createDataFrame(items, "item_id string, text string").withColumn("rank", F.lit("clash"))
    return sorted(map(tuple, ranking.rank_documents(texts, asked, **settings).collect()), key=str)


def test_ranks_match_brute_force_with_ties_repeats_and_odd_rows(spark):
    chance = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "Ünï", "日本", "X-Y", "x"]
    documents = [(i, " ".join(words[min(int(chance.expovariate(0.1)), 45)] for _ in range(chance.randint(1, 60)))) for i in range(400)]
    # Copies tie; null, empty and wordless texts have no score; a long one is worked through whole.
    documents += [(1000 + i, documents[7][1]) for i in range(60)] + [(None, documents[7][1]), (5, documents[9][1]), (2000, None), (2001, ""), (2002, " -- "), (2003, "w1 w44 " * 9000)]
    items = [(str(i), " ".join(chance.choices(words, k=9))) for i in range(12)]
    items += [("copy", documents[7][1]), ("copy", documents[7][1]), ("none", None), ("empty", ""), ("unknown", "zzz"), (None, "w3 W3"), ("long", " ".join(words * 100))]
    expected = _expected(documents, [i for i in items if i[1]], 20)
    assert _found(spark, documents, items) == expected
    assert _found(spark, documents, items, block_bytes=8_000) == expected


def test_empty_tables(spark):
    assert _found(spark, [], [("a", "b")]) == []
    assert _found(spark, [(1, "b")], []) == []


def test_reading_stops_before_the_end_of_the_lists():
    class Counting(np.ndarray):
        read = 0

        def __getitem__(self, at):
            if isinstance(at, slice):
                Counting.read += len(range(*at.indices(len(self))))
            return super().__getitem__(at)

    size = 100_000
    documents = np.arange(size)
    lists = [(documents, np.maximum(1, 10**6 - 10**5 * documents).view(Counting)) for _ in range(2)]
    found, scores = ranking.resolved_scores(lists, size, best=3, floor=10**6)
    assert found.tolist() == [0, 1, 2] and scores.tolist() == [2_000_000, 1_800_000, 1_600_000]
    assert Counting.read < 1000
