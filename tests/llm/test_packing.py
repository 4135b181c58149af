"""Packing of examples into sequences: nothing lost, no limit broken, little padding."""

import os
import zlib
from collections import defaultdict
from struct import pack

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsift.llm import packing, queries
from logsift.llm.packing import Limits

# Made-up texts, among them ones with odd white space, special strings and no words at all.
TEXTS = [None, "", " ", "a  b ", "a\n b\n\n  c's 's ' x", "tab\t x \x1c y　 z", "<|endoftext|> hi<|endoftext|>", "１２ 3４ é É日本", "x" * 9000, " " * 3000, "so it goes on " * 2000]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def _sequences(pieces):
    found = defaultdict(list)
    for piece in pieces:
        found[piece["sequence_id"]].append(piece)
    return [sorted(s, key=lambda p: p["offset"]) for s in found.values()]


def test_ids_are_those_of_the_tokenizer_file(spark, tokenizer_path):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    found = {r["doc_id"]: r["ids"] for r in packing.tokenised(documents, tokenizer_path, end_id=7).collect()}
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    for number, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        assert found[number] == pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("limits", [Limits(64, 8, 64), Limits(64, 3, 20), Limits(1, 1, 1), Limits(1024, 256, 1024)])
def test_every_token_lies_in_one_piece_within_all_limits(spark, limits):
    examples = [(i if i % 5 else None, bytes((i + k) % 251 for k in range(4 * (i * 37 % 150))), bytes(k % 3 != 0 for k in range(i * 37 % 150))) for i in range(300)]
    examples += [(7000, bytes(4 * 5000), None), (7000, bytes(4 * 5000), None), (7001, None, None)]
    rows = spark.createDataFrame(examples, "doc_id long, ids binary, loss binary").withColumn("offset", F.lit("clash"))
    pieces = packing.pack_examples(rows.coalesce(2), limits, loss_col="loss").collect()
    sequences = _sequences(pieces)
    assert sum(len(ids or b"") for _, ids, _ in examples) == sum(len(p["ids"]) for p in pieces)
    losses = {key: loss for key, _, loss in examples if key}
    for sequence in sequences:
        assert [p["offset"] for p in sequence] == [sum(q["length"] for q in sequence[:i]) for i in range(len(sequence))]
        assert len(sequence) <= limits.segments and sum(p["length"] for p in sequence) <= limits.tokens
        known = [p for p in sequence if p["doc_id"]]
        assert sum(sum(losses[p["doc_id"]][p["start"] : p["start"] + p["length"]]) if losses[p["doc_id"]] else p["length"] for p in known) <= limits.loss_tokens
    by_example = defaultdict(list)
    for piece in pieces:
        by_example[piece["doc_id"]].append(piece)
    for key, ids, _ in examples:
        if key and key < 7000 and ids:
            own = sorted(by_example[key], key=lambda p: p["start"])
            assert b"".join(p["ids"] for p in own) == ids
            assert {p["doc_tokens"] for p in own} == {len(ids) // 4}


def test_limits_without_room_are_refused(spark):
    with pytest.raises(ValueError, match="room"):
        packing.pack_examples(spark.createDataFrame([], "doc_id long, ids binary"), Limits(segments=0))


def test_whole_documents_are_packed_without_padding(spark, data_root, tokenizer_path):
    folder = f"{data_root}/sf0.001"
    pieces = queries.packed_documents(spark, folder).collect()
    for sequence in _sequences(pieces):
        length = sum(p["length"] for p in sequence)
        assert length == 1024 or length & (length - 1) == 0
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    by_document = defaultdict(list)
    for piece in pieces:
        by_document[piece["doc_id"]].append(piece)
    documents = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert len(by_document) == len(documents)
    for row in documents:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        start = 0
        for piece in sorted(by_document[row["doc_id"]], key=lambda p: p["start"]):
            assert piece["start"] == start and piece["doc_tokens"] == len(ids)
            own = ids[start : start + piece["length"]]
            assert piece["ids_crc32"] == zlib.crc32(pack(f"<{len(own)}I", *own))
            start += piece["length"]
        assert start == len(ids)


def test_no_examples_give_no_pieces(spark, tokenizer_path):
    empty = packing.tokenised(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path, end_id=0)
    assert packing.pack_examples(empty).collect() == []
