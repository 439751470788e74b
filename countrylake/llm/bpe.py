"""Byte-level BPE encoding and decoding: whole pre-tokens by a minimal perfect hash, the others by merging their bytes."""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from countrylake.session import ship_to_executors

# Splits a text into pre-tokens, each of which is encoded alone; every character belongs to one.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_ASCII = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)  # the same, faster
_MOST_KNOWN = 400_000  # pre-tokens whose ids a task remembers
_ROWS = 200  # texts whose ids are sent on together
_LONGEST_KNOWN = 64  # characters of a pre-token that is worth remembering


class Vocabulary:
    """Tokens by rank, found through a minimal perfect hash: as many places as tokens, and no two share one.

    A token's first hash names a group, and the group's seed gives the token's place by a second hash. Seeds are searched
    for the largest groups first. A group of one takes any free place, kept as a negative seed.
    """

    def __init__(self, tokens: dict[bytes, int]):
        self.tokens = dict(zip(tokens.values(), tokens.keys(), strict=True))
        self.longest = max(map(len, tokens), default=0)
        self._places: list[bytes | None] = [None] * len(tokens)
        self._seeds = [0] * (len(tokens) // 3 + 1)
        groups: list[list[bytes]] = [[] for _ in self._seeds]
        for token in tokens:
            groups[xxh3_64_intdigest(token) % len(groups)].append(token)
        single = []
        for group in sorted(range(len(groups)), key=lambda g: -len(groups[g])):
            members, seed = groups[group], 1
            if len(members) == 1:
                single.append(group)
            while len(members) > 1:
                places = {xxh3_64_intdigest(token, seed) % len(tokens) for token in members}
                if len(places) == len(members) and all(self._places[p] is None for p in places):
                    for token in members:
                        self._places[xxh3_64_intdigest(token, seed) % len(tokens)] = token
                    self._seeds[group] = seed
                    break
                seed += 1
        free = (p for p, token in enumerate(self._places) if token is None)
        for group, place in zip(single, free, strict=True):
            self._places[place], self._seeds[group] = groups[group][0], -place - 1
        self._ranks = [tokens[token] for token in self._places]
        self._joined = tokens  # what two neighbours may be joined to

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """The vocabulary of a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def rank(self, token: bytes) -> int | None:
        """The rank of a token, or None when the vocabulary lacks it."""
        if not 0 < len(token) <= self.longest:
            return None
        seed = self._seeds[xxh3_64_intdigest(token) % len(self._seeds)]
        place = -seed - 1 if seed < 0 else xxh3_64_intdigest(token, seed) % len(self._places)
        return self._ranks[place] if self._places[place] == token else None

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token: the adjacent pair with the lowest rank is joined, the leftmost first, until none is known.

        Tokens are linked by where their neighbours start. The heap may hold pairs that a merge has broken up since.
        """
        size, rank = len(piece), self._joined.get
        after, before = list(range(1, size + 2)), list(range(-1, size))
        ranks = [rank(piece[start : start + 2]) for start in range(size - 1)]
        heap = [(known, start, start + 2) for start, known in enumerate(ranks) if known is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = after[start]
            if middle < 0 or middle == end or after[middle] != end:
                continue
            after[start], after[middle], before[end] = end, -1, start
            if end < size and (known := rank(piece[start : after[end]])) is not None:
                heapq.heappush(heap, (known, start, after[end]))
            if start and (known := rank(piece[before[start] : end])) is not None:
                heapq.heappush(heap, (known, before[start], end))
        ids, start = [], 0
        while start < size:
            ids.append(rank(piece[start : after[start]]))
            start = after[start]
        return ids

    def encode(self, piece: str) -> tuple[int, ...]:
        """Ids of one pre-token."""
        data = piece.encode("utf-8")
        whole = self.rank(data)
        return tuple(self.merge(data)) if whole is None else (whole,)


def pre_tokens(text: str) -> list[str]:
    """The parts of a text that are encoded alone."""
    return (_ASCII if text.isascii() else PATTERN).findall(text)


class _Known(dict):
    """Ids of the first pre-tokens that a task meets, up to a fixed number; the frequent ones come early."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self._vocabulary.encode(piece)
        if len(piece) <= _LONGEST_KNOWN and len(self) < _MOST_KNOWN:
            self[piece] = ids
        return ids


def decode_ids(ids: Iterable[int], vocabulary: Vocabulary) -> bytes:
    """The bytes that token ids stand for; an unknown id is an error."""
    return b"".join(map(vocabulary.tokens.__getitem__, ids))


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `documents`, repeated and nameless ones too: doc_id, ids, and `decoded`, the ids' bytes.

    Whole texts are encoded; null counts as empty and has no ids. Special tokens' names are ordinary text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(vocabulary)
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                rows = batch.slice(first, _ROWS)
                pieces = (pre_tokens(text or "") for text in rows.column(1).to_pylist())
                ids = [list(chain.from_iterable(map(known.__getitem__, p))) for p in pieces]
                decoded = [decode_ids(x, vocabulary) for x in ids]
                columns = [rows.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    ship_to_executors(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")


def multilingual_vocabulary() -> str:
    """The rank file for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
