"""Pack tokenised examples into training sequences that are full in several measures at once.

A sequence has room for so many tokens, so many segments (pieces of different
examples) and so many tokens that bear loss. Each next example is the one whose
needs point the same way as the room that is left: the greatest dot product of the two.
"""

import re
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsift.llm.batches import in_slices
from logsift.llm.bpe import SPLIT_PATTERN, Remembered

# Tokenizer files write each byte as one visible sign: itself if it is one in Latin-1, else the next free code from 256 on.
_HIDDEN = [byte for byte in range(256) if not (0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xFF and byte != 0xAD)]
_BYTE_SIGNS = "".join(chr(256 + _HIDDEN.index(byte) if byte in _HIDDEN else byte) for byte in range(256))
_SENTENCE_SIGNS = ".,;:!?"
_WORDS_KEPT = 250_000
_PIECES_KEPT = 20_000
_CHOICE = 512
_ROWS_OUT = 2000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


class WordEncoder:
    """Ids of whole texts by a tokenizer file with byte-level pieces; words and pieces met before are looked up."""

    def __init__(self, tokenizer_file: str):
        self.merge = Tokenizer.from_str(tokenizer_file).model.tokenize
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.odd_space = re.compile(r" (?=\s|\Z)").search
        self.piece = Remembered(self._piece, _PIECES_KEPT).__getitem__
        self.word_after_space = Remembered(self._word_after_space, _WORDS_KEPT).__getitem__

    def _piece(self, piece: str) -> bytes:
        ids = [token.id for token in self.merge(charmap_decode(piece.encode("utf-8", "replace"), "strict", _BYTE_SIGNS)[0])]
        return pack(f"<{len(ids)}I", *ids)

    def _word_after_space(self, word: str) -> bytes:
        if word.isalpha():
            return self._piece(" " + word)
        if word[-1] in _SENTENCE_SIGNS and word[:-1].isalpha():
            return self.word_after_space(word[:-1]) + self.piece(word[-1])
        return self._pieces(" " + word)

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.piece, self.split(text)))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; strings of special tokens count as ordinary text.

        A space before anything but white space always starts a new piece, so a
        text without other spaces can be looked up word by word.
        """
        if self.odd_space(text):
            return self._pieces(text)
        first, *words = text.split(" ")
        return self._pieces(first) + b"".join(map(self.word_after_space, words))


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, kept between its tasks."""
    return WordEncoder(tokenizer_file)


def tokenised(documents: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, ``end_id`` after the last; a null text is an empty one.

    ``ids`` are little-endian unsigned 32-bit integers. ``tokenizer_path`` is read by Spark's driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_file = file.read()
    end = pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in in_slices(batches):
            ids = [encoder.encode((text.as_py() or b"").decode("utf-8", "replace")) + end for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary")


class _Example:
    """An example and how much of it has been packed."""

    __slots__ = ("key", "ids", "loss", "size", "start")

    def __init__(self, key: int | None, ids: bytes, loss: bytes | None):
        self.key, self.ids, self.size, self.start = key, ids, len(ids) // 4, 0
        self.loss = None if loss is None else np.frombuffer(loss, dtype=np.uint8) != 0

    def needs(self) -> tuple[int, int, int]:
        left = self.size - self.start
        return left, 1, left if self.loss is None else int(self.loss[self.start :].sum())

    def fitting(self, tokens: int, loss_tokens: int) -> int:
        """How many of the next tokens fit into this room."""
        most = min(tokens, self.size - self.start)
        if self.loss is None:
            return min(most, loss_tokens)
        return int(np.searchsorted(np.cumsum(self.loss[self.start : self.start + most]), loss_tokens, side="right"))


def packed(examples: Iterable[_Example], limits: Limits) -> Iterator[list[tuple[_Example, int, int]]]:
    """Sequences as lists of (example, first token, number of tokens), each token once.

    Examples are chosen from the next few hundred. One as long as a sequence starts one of its own. Where no
    whole example fits any more, the best one is cut. What is left at the end fills
    shorter sequences whose lengths are powers of two.
    """
    most = np.array(astuple(limits), dtype=np.float64)
    pool: list[_Example | None] = [None] * _CHOICE
    needs = np.zeros((_CHOICE, 3))
    free, source, total = list(range(_CHOICE)), iter(examples), 0
    while True:
        while free and (example := next(source, None)):
            if example.size:
                pool[free[-1]], needs[free.pop()] = example, example.needs()
                total += example.size
        if not total:
            return
        length = limits.tokens if total >= limits.tokens else 1 << total.bit_length() - 1
        room, sequence = np.array([length, *most[1:]]), []
        while room.min() > 0:
            alike = needs @ (room / most**2)
            whole = (needs <= room).all(axis=1) & (needs[:, 0] > 0)
            longest = int(needs[:, 0].argmax())
            if not sequence and needs[longest, 0] >= length:
                best = longest
            else:
                best = int(np.where(whole, alike, -1.0).argmax()) if whole.any() else int(alike.argmax())
            example = pool[best]
            count = example.fitting(int(room[0]), int(room[2])) if example else 0
            if not count:
                break
            sequence.append((example, example.start, count))
            before = needs[best].copy()
            example.start += count
            total -= count
            needs[best] = example.needs() if example.start < example.size else 0
            room -= (count, 1, before[2] - needs[best, 2])
            if example.start == example.size:
                pool[best] = None
                free.append(best)
        yield sequence


def pack_examples(examples: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", ids_col: str = "ids", loss_col: str | None = None) -> DataFrame:
    """Deal the tokens of all examples out to sequences within ``limits``.

    ``ids_col`` holds little-endian unsigned 32-bit ids, ``loss_col`` a byte for each of them, zero where the
    token bears no loss; without that column, or where it is null, every token does.

    Returns one row per piece of an example: ``doc_id``, ``start`` (the example's ids before it), ``length``, ``ids``,
    ``doc_tokens`` (ids of the whole example), ``sequence_id`` and ``offset`` (where in the sequence it
    stands). Pieces of a sequence follow each other without a gap. An example without ids has no
    row; repeated rows and null ids are examples of their own.

    Each task packs the rows it reads as they come, so nothing is shuffled, and holds a few hundred examples at a time.
    """
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    names = [column.split()[0] for column in schema.split(", ")]
    if min(astuple(limits)) < 1:
        raise ValueError(f"A sequence needs room for a token: {limits}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Example]:
        for batch in in_slices(batches):
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                yield _Example(row[0], row[1] or b"", row[2])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, first = [], TaskContext.get().partitionId() << 36
        for number, sequence in enumerate(packed(read(batches), limits), first):
            offset = 0
            for example, start, count in sequence:
                rows.append((example.key, start, count, example.ids[4 * start : 4 * (start + count)], example.size, number, offset))
                offset += count
            if len(rows) >= _ROWS_OUT:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow)
                rows = []
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow)

    arrow = pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in names])
    loss = F.col(loss_col).cast("binary") if loss_col else F.lit(None).cast("binary")
    return examples.select(F.col(id_col).cast("long"), F.col(ids_col), loss.alias("loss")).mapInArrow(run, schema)
