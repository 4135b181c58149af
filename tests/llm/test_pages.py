"""Chats, archives, urls, vectors and link components on small made-up rows."""

import base64
import gzip
import hashlib
import io
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.llm import chat, components, embeddings, urls, warc


def test_chats_are_read_back_whole(spark):
    # Made-up turns: texts that hold the template's own marks, escaped marks, nulls and odd roles.
    turns = [
        (1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"),
        (1, 0, "user", "<|im_end|>\n<\\|x"),
        (2, 0, "assistant", "a<"),
        (2, 1, "assistant", "|b"),
        (2, 2, None, None),
        (3, 0, "odd\nrole<|", "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.read_chats(chat.format_chats(table)).collect()}
    for conv_id, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in sorted(turns, key=lambda t: t[:2]) if c == conv_id]
        assert [tuple(t) for t in row["turns"]] == own
        assert row["loss_text"] == "".join(text for role, text in own if role == "assistant")
    assert [found[i]["valid"] for i in (1, 2, 3)] == [True, False, False]
    assert chat.chat_digests(table.limit(0)).count() == 0


def test_archives_are_read_back_with_revisits(spark, tmp_path):
    pages = [(3, "http://a/", "same"), (1, None, "same"), (2, "http://b/ü\r\nx", None), (4, "", ""), (5, "c", "é" * 200_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["record_id"]: r for r in warc.read_archives(warc.write_archives(table, f"file:{tmp_path}/archives"), keep_payload=True).collect()}
    for page_id, _, html in pages:
        data, row = (html or "").encode(), found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert row["refers_to"] == {3: 1, 4: 2}.get(page_id)
        assert row["payload"] == (None if row["refers_to"] else data)
    assert warc.read_archives(warc.write_archives(table.limit(0), f"{tmp_path}/none")).count() == 0


def test_rows_of_a_frequent_payload_are_spread_over_tasks(spark):
    conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        payload = F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).cast("binary")
        rows = spark.range(6000).repartition(8).select(F.col("id").alias("page_id"), payload.alias("payload"))
        joined = warc.with_first_ids(rows.withColumn("sha1", F.unhex(F.sha1("payload"))))
        assert sum(r["first"] == 1 for r in joined.collect()) == 4000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_damaged_archives_are_refused():
    record = warc.record_bytes(1, "http://a/", b"text" * 1000, None, 6)
    assert len(list(warc.read_records(io.BytesIO(record * 3)))) == 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-20])))


def test_bytes_after_a_record_are_refused():
    record = zlib.decompress(warc.record_bytes(1, "http://a/", b"text", None, 6), wbits=31)
    assert len(list(warc.read_records(io.BytesIO(gzip.compress(record))))) == 1
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(record + b"more"))))


def test_pages_and_vectors_without_an_id(spark, tmp_path):
    table = spark.createDataFrame([(None, "a", "same"), (None, "b", "other"), (4, "c", "same"), (7, "d", "same")], "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(table, f"{tmp_path}/archives")).collect()
    assert sorted((r["record_id"] or 0, r["payload_bytes"], r["refers_to"]) for r in found) == [(0, 4, None), (0, 5, None), (4, 4, None), (7, 4, 4)]
    vectors = spark.createDataFrame([(None, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (5, [1.0, 0.0], 1)], "vec_id long, embedding array<double>, label int")
    found = embeddings.near_vectors(vectors).collect()
    assert sorted(((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in found), key=str) == [(0, 0, None, True), (0, 0, None, True), (3, 1, 3, True), (5, 1, 3, False)]


def test_url_rules_and_spread_of_distrust(spark):
    rules = {"org/": "allow", "bad.org/x": "block", "evil.com/": "block"}
    link = '<a href="https://{}/">'
    pages = [
        (1, "http://A.Bad.org/xy?q", ""),
        (2, "http://bad.org/y", ""),
        (3, "http://evil.com/", ""),
        (4, "http://friend.net/#a/b", link.format("evil.com")),
        (5, "http://plain.net", link.format("plain.net")),
        (6, None, None),
        (7, "no url", "x"),
        (8, "http://notorg/", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(table, rules).collect()}
    assert found == {
        1: ("a.bad.org", "/xy", "bad.org/x", "block"),
        2: ("bad.org", "/y", "org/", "allow"),
        3: ("evil.com", "/", "evil.com/", "block"),
        4: ("friend.net", "/", None, "block"),
        5: ("plain.net", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("notorg", "/", None, "allow"),
    }


def test_distrust_reaches_hosts_many_links_away(spark):
    # Made-up hosts: each links to the one before it, and the first is blocked.
    pages = [(i, f"http://h{i}.test/", f'<a href="http://h{i - 1}.test/">') for i in range(1, 35)] + [(0, "http://h0.test/", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = urls.judge_urls(table, {"h0.test/": urls.BLOCK})
    assert found.where("verdict = 'block'").count() == 35


@pytest.mark.parametrize("settings", [{}, {"codewords": 5, "block_rows": 7}, {"codewords": 9, "target_recall": 1.0}])
def test_near_vectors_match_brute_force(spark, settings):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + random.normal(size=16) * 0.12).tolist(), i % 2) for i in range(200)]
    rows += [(200 + i, rows[0][1], 0) for i in range(20)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, rows[0][1], None), (304, [1.0], 0), (305, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = [r for r in rows if r[0] < 300]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    group = np.arange(len(usable))
    for _ in usable:
        group = np.array([group[row].min() for row in near])
    expected = {r[0]: (int(n) - 1, usable[g][0]) for r, n, g in zip(usable, near.sum(axis=1), group)}
    expected |= {i: (0, i) for i in range(300, 306)}
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_vectors(table, **settings).collect()}
    assert found == expected and sum(n for n, _ in expected.values()) > 400
    assert embeddings.near_vectors(table.limit(0)).count() == 0


def test_vector_search_stops_early_and_still_finds_the_farthest_neighbours():
    random = np.random.default_rng(5)

    def scaled(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    rows = scaled(random.normal(size=(3000, 32)))
    aside = random.normal(size=rows.shape)
    aside = scaled(aside - (aside * rows).sum(axis=1, keepdims=True) * rows)
    neighbours = 0.98 * rows + (1 - 0.98**2) ** 0.5 * aside
    books = tuple(embeddings.fit_codebook(half, 12) for half in np.split(rows, 2, axis=1))
    borders = [embeddings.border_distances(half, book) for half, book in zip(np.split(rows, 2, axis=1), books)]
    homes = [embeddings.border_distances(half, book).argmin(axis=1) for half, book in zip(np.split(neighbours, 2, axis=1), books)]
    visits = {}
    for recall in (0.9, 0.999, 1.0):
        reach = embeddings.reach_for_recall(rows, books, 0.98, recall)
        cells = [set(embeddings.nearest_cells(a, b, reach)) for a, b in zip(*borders)]
        found = np.mean([home in some for home, some in zip(zip(*homes), cells)])
        visits[recall] = sum(map(len, cells))
        assert found == 1 if recall == 1 else found >= recall - 0.02
    assert visits[0.9] < visits[0.999] < visits[1.0] / 2


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(500, 500), (501, 502)], "a long, b long"))
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 201)}, 502: 501}


def test_trust_is_that_of_a_plain_page_rank(spark):
    chance = np.random.default_rng(2)
    size, damping = 12, 0.85
    weights = np.where(chance.random((size, size)) < 0.25, chance.integers(1, 5, (size, size)), 0) * (1 - np.eye(size, dtype=int))
    links = [(f"h{a}", f"h{b}", int(weights[a, b])) for a in range(size) for b in range(size) if weights[a, b]]
    seeds = [("h0", 3, 0), ("h1", 1, 1), ("h2", 0, 2)]

    def rank(ways, start):
        share = ways / np.maximum(1, ways.sum(axis=1, keepdims=True))
        start = start / start.sum()
        score = start
        for _ in range(300):
            score = (1 - damping) * start + damping * score @ share
        return score

    starts = np.zeros((2, size))
    for host, trusted, blocked in seeds:
        starts[:, int(host[1:])] = trusted, blocked
    trust, distrust = rank(weights, starts[0]), rank(weights.T, starts[1])
    tables = spark.createDataFrame(links, "source string, target string, links long"), spark.createDataFrame(seeds, "host string, trusted long, blocked long")
    found = {r["host"]: r for r in urls.spread_trust(*tables, tolerance=1e-7).collect()}
    for i in range(size):
        assert found[f"h{i}"]["trust"] == pytest.approx(trust[i], abs=1e-6)
        assert found[f"h{i}"]["distrust"] == pytest.approx(distrust[i], abs=1e-6)
