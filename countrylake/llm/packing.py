"""Packing of tokenised documents into fixed windows by best-fit decreasing."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countrylake.llm.bpe import Vocabulary, pre_tokens
from countrylake.session import ensure_checkpoint_dir, ship_to_executors

_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_END_OF_TEXT = "<|endoftext|>"  # one token, numbered after the ranks, wherever a text holds it
_GROUP_BYTES = 20 << 20  # bytes of text, on average, whose pieces one task packs together
_SENT_BYTES = 2 << 20  # bytes of ids that are sent on together


@lru_cache(maxsize=2)
def _encoders(path: str) -> tuple:
    """The vocabulary with its full split pattern, and with one that is faster and equal without runs of white space."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(
        tiktoken.Encoding(name, pat_str=_WORDS + end, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})
        for name, end in (("full", r"|\s+(?!\S)|\s+"), ("single", r"|\s+"))
    )


_RUN = re.compile(r"\s\s|[\x1c-\x1f\x85]")


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary.read(path)


def token_ids(text: str, path: str) -> list[int]:
    """The ids of a text under the rank file `path`."""
    full, single = _encoders(path)
    try:
        return (full if _RUN.search(text) else single).encode(text, allowed_special="all")
    except ValueError:  # hundreds of thousands of white-space characters in a row exceed the fast encoder's stack
        vocabulary, ids = _vocabulary(path), []
        for part in text.split(_END_OF_TEXT):
            for piece in pre_tokens(part):
                ids += vocabulary.encode(piece)
            ids.append(len(vocabulary.tokens))
        return ids[:-1]


def _tokenized_pieces(path: str, window: int, end_id: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId() << 32, {}
        columns = ["doc_id", "start", "length", "doc_tokens", "ids", "salt"]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in batch.itertuples(index=False):
                text = text or ""
                # Equal rows are numbered, so that they can be dealt out; which of them has which number is all one.
                row = hash((None if pd.isna(doc_id) else doc_id, text))
                copy = seen[row] = seen.get(row, -1) + 1
                salt = task + copy if copy else 0
                data = np.array([*token_ids(text, path), end_id], "<u4").tobytes()
                size = len(data) // 4
                rows += [(doc_id, a, min(window, size - a), size, data[4 * a : 4 * (a + window)], salt) for a in range(0, size, window)]
                held += len(data)
                if held > _SENT_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return run


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; `lengths` fall. The tightest open sequence that fits takes a piece.

    A segment tree over remaining capacities holds, in each node, whether some open sequence has a capacity below it.
    """
    leaves = 1 << window.bit_length()
    tree, open_by = [0] * (2 * leaves), [[] for _ in range(leaves)]
    sequence, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def change(capacity: int, by: int) -> None:
        node = capacity + leaves
        while node:
            tree[node] += by
            node >>= 1

    for i, length in enumerate(lengths.tolist()):
        node = length + leaves
        while node > 1 and not tree[node]:  # up to the first subtree to the right that holds an open sequence
            while node > 1 and node & 1:
                node >>= 1
            node = node + 1 if node > 1 else 1
        if node > 1:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            capacity = node - leaves
            own = open_by[capacity].pop()
            change(capacity, -1)
        else:
            own, capacity, made = made, window, made + 1
        sequence[i], offset[i] = own, window - capacity
        if capacity > length:
            open_by[capacity - length].append(own)
            change(capacity - length, 1)
    return sequence, offset


def _pack(window: int):
    def run(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), window)
        return rows.assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset).drop(columns="part")

    return run


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    window: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Token pieces placed in sequences of at most `window` tokens.

    Documents are tokenised with the byte-level rank file `vocabulary`, end with `end_id`, and are cut into full
    windows; the rest of each goes, by best-fit decreasing, into the tightest open sequence. Pieces are dealt to tasks
    by about 20 MB of text, each of which packs alone, so the work is independent and repeatable.

    Returns one row per piece: doc_id, start, length, doc_tokens, ids (little-endian unsigned 32-bit), sequence_id,
    offset. Null text counts as empty and gives the end token alone; repeated rows are packed once each.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    ship_to_executors(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    size = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 100)).first()[0] or 0  # a short text takes room too
    parts = max(1, round(size / _GROUP_BYTES))
    pieces = texts.mapInPandas(
        _tokenized_pieces(vocabulary, window, end_id), "doc_id long, start long, length long, doc_tokens long, ids binary, salt long"
    )
    part = F.pmod(F.xxhash64("doc_id", "start", "ids", "salt"), F.lit(parts))
    return (
        pieces.withColumn("part", part)
        .drop("salt")
        .groupBy("part")
        .applyInPandas(
            _pack(window),
            "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long",
        )
    )


def default_vocabulary() -> str:
    """The rank file of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
