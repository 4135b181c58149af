"""Byte-level BPE: whole texts to token ids and back.

A piece of text that is itself in the vocabulary is resolved by one lookup in a
minimal perfect hash. Any other piece is merged from single bytes, the pair of
lowest rank first, with a heap over a linked list of its parts.
"""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.batches import in_slices

# How a text is cut into pieces before merging: contractions, runs of letters,
# of digits and of other signs, each with one space before it, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 200_000
_KEYS_PER_BUCKET = 2
_PRIME = 2**32 - 5


class PerfectHash:
    """A minimal perfect hash from a fixed set of byte strings to their numbers: a slot for each, and no slot empty."""

    def __init__(self, keys: list[bytes], numbers: list[int]):
        self.size = len(keys)
        self.buckets = self.size // _KEYS_PER_BUCKET + 1
        self.shifts = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        self.numbers = [0] * self.size
        members: list[list[tuple[int, int]]] = [[] for _ in range(self.buckets)]
        for place, key in enumerate(keys):
            hashed = xxhash.xxh3_64_intdigest(key)
            members[hashed % self.buckets].append((hashed, place))
        free = iter(range(self.size))
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            group = members[bucket]
            if len(group) == 1:
                # A lone key takes the next free slot, noted as a negative shift.
                slots = [next(s for s in free if self.keys[s] is None)]
                self.shifts[bucket] = -1 - slots[0]
            else:
                shift = 0
                while len(set(slots := [self._slot(h, shift) for h, _ in group])) < len(group) or any(self.keys[s] is not None for s in slots):
                    shift += 1
                self.shifts[bucket] = shift
            for slot, (_, place) in zip(slots, group):
                self.keys[slot], self.numbers[slot] = keys[place], numbers[place]

    def _slot(self, hashed: int, shift: int) -> int:
        return ((hashed >> 32) + shift * (hashed & 0xFFFFFFFF)) % _PRIME % self.size

    def find(self, key: bytes) -> int | None:
        """The number given with ``key``, or None for a string outside the set."""
        hashed = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[hashed % self.buckets]
        slot = -1 - shift if shift < 0 else ((hashed >> 32) + shift * (hashed & 0xFFFFFFFF)) % _PRIME % self.size
        return self.numbers[slot] if self.keys[slot] == key else None


class Remembered(dict):
    """Answers of ``find`` by key, in two generations: what has not been asked for lately goes first."""

    def __init__(self, find, size: int = _REMEMBERED):
        super().__init__()
        self.find, self.size, self.old = find, size, {}

    def __missing__(self, key):
        found = self.old[key] if key in self.old else self.find(key)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[key] = found
        return found


class Encoder:
    """Encodes texts by a rank file: one base64 token and its rank on each line."""

    def __init__(self, rank_file: bytes):
        lines = [line.split() for line in rank_file.splitlines() if line]
        tokens, ranks = [base64.b64decode(token) for token, _ in lines], [int(rank) for _, rank in lines]
        self.tokens = dict(zip(ranks, tokens))
        self.whole = PerfectHash(tokens, ranks).find
        self.merges = dict(zip(tokens, ranks)).get
        self.pairs = {tuple(token): rank for token, rank in zip(tokens, ranks) if len(token) == 2}.get
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.odd_space = re.compile(r" (?=\s|\Z)").search
        self.ids_of = Remembered(self._ids).__getitem__
        self.ids_after_space = Remembered(lambda word: self._pieces(" " + word)).__getitem__

    def _ids(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        whole = self.whole(data)
        ids = self._merge(data) if whole is None else [whole]
        return pack(f"<{len(ids)}I", *ids)

    def _merge(self, data: bytes) -> list[int]:
        size, rank_of = len(data), self.merges
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # The rank of the pair that starts at each part; the heap may hold older ones.
        pair = [*map(self.pairs, zip(data, data[1:])), None]
        heap = [rank * size + i for i, rank in enumerate(pair) if rank is not None]
        heapify(heap)
        while heap:
            rank, start = divmod(heappop(heap), size)
            if pair[start] != rank:
                continue
            middle = after[start]
            end = after[start] = after[middle]
            pair[middle] = pair[start] = None
            if end < size:
                before[end] = start
                if (joined := rank_of(data[start : after[end]])) is not None:
                    pair[start] = joined
                    heappush(heap, joined * size + start)
            if start:
                left = before[start]
                pair[left] = joined = rank_of(data[left:end])
                if joined is not None:
                    heappush(heap, joined * size + left)
        ids, start = [], 0
        while start < size:
            ids.append(rank_of(data[start : after[start]]))
            start = after[start]
        return ids

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.ids_of, self.split(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a text, each as a little-endian unsigned 32-bit integer.

        A space before anything but white space always starts a new piece, so a
        text without other spaces is split there first, and each word with its
        punctuation is looked up whole.
        """
        if self.odd_space(text):
            return self._pieces(text)
        first, *words = text.split(" ")
        return self._pieces(first) + b"".join(map(self.ids_after_space, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=4)
def _encoder(rank_file: bytes) -> Encoder:
    """One encoder per Python worker, kept between its tasks."""
    return Encoder(rank_file)


def _read(rank_path: str) -> bytes:
    with open(rank_path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns one row per input row: ``doc_id``, ``n_tokens`` and ``ids``, the ids
    as little-endian unsigned 32-bit integers in one binary value. A null text
    is encoded as an empty one, to no ids. ``rank_path`` is read by the driver.
    """
    ranks = _read(rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in in_slices(batches):
            ids = [encoder.encode((text.as_py() or b"").decode("utf-8", "replace")) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``encoded``, as :func:`encode_texts` returns it, with the column ``decoded``: the UTF-8 bytes of the ids."""
    ranks = _read(rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in in_slices(batches):
            decoded = [encoder.decode(ids.as_py() or b"") for ids in batch.column(2)]
            yield pa.record_batch([*batch.columns, pa.array(decoded, pa.binary())], names=["doc_id", "n_tokens", "ids", "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")
