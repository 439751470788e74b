"""Vectorised 64-bit hashes of words and word shingles, computed over the UTF-8 bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 20  # bytes of text hashed together; a longer text forms a slice of its own

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    return tuple(
        np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, x, np.uint64))]) for x in (_BASE, inverse)
    )


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: list[str | bytes | None], most: int = _SLICE) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in UTF-8, in runs of about `most` bytes, each with the index of its first text; null is empty."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")
        if run and size + len(data) > most:
            yield first, run
            first, run, size = i, [], 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, run


def word_hashes(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every white-space separated word, and the index of each text's first word (one more at the end)."""
    data = _LOWER[np.frombuffer(b" " + b" ".join(run) + b" ", dtype=np.uint8)]
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * power[: len(data)])])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    offsets = np.cumsum([1] + [len(x) + 1 for x in run])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `words` words, A-Z in lower case.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    for _, run in slices(texts):
        hashes, first = word_hashes(run)
        grams = np.zeros(len(hashes), np.uint64)
        for j in range(words):
            grams[: len(hashes) - j] = mix(grams[: len(hashes) - j] + hashes[j:] + np.uint64(j + 1))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(grams[a : b - words + 1])
            elif b > a:
                short = np.uint64(b - a)
                for h in hashes[a:b]:
                    short = mix(np.array([short]) + h)[0]
                yield np.array([short], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
