"""Runs of consecutive words over the UTF-8 bytes of many texts at once, and a table that numbers the distinct runs."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)  # the primes of the 64-bit xxHash
_CRC = np.array([zlib.crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)  # a byte's own contribution
BLOCK = 1 << 16  # words whose runs are numbered together


@dataclass
class Words:
    """The words of several texts, laid out with one space between neighbours, A-Z in lower case."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # which text a word belongs to
    joined: np.ndarray  # whether the next word continues the same stretch of text


def split_words(run: list[bytes], gaps: np.ndarray, stops: np.ndarray | None = None) -> Words:
    """Cut texts into words at the byte values in `gaps` and `stops`; no run of words crosses a stop or a text's end."""
    raw = _LOWER[np.frombuffer(b" " + b" ".join(run) + b" ", np.uint8)]
    between = np.zeros(256, bool)
    between[gaps] = True
    stop = np.zeros(256, bool)
    if stops is not None:
        stop[stops] = True
    inside = ~(between | stop)[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    borders = np.cumsum([0] + [len(x) + 1 for x in run])
    stopped = stop[raw]
    stopped[borders] = True
    passed = np.cumsum(stopped, dtype=np.int32)
    joined = np.zeros(len(starts), bool)
    joined[:-1] = passed[starts[1:]] == passed[ends[:-1] - 1]
    text = np.searchsorted(borders, starts, side="right") - 1
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    data = np.concatenate([np.where(inside, raw, 32)[kept], np.full(8, 32)]).astype(np.uint8)
    sizes = ends - starts
    ends = np.cumsum(sizes + 1) - 1
    return Words(data, ends - sizes, ends, text, joined)


def runs(words: Words, first: int, last: int, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For 1 to `longest` words: which words of first..last start a run of that length."""
    at = np.arange(first, last)
    yield 1, at
    for length in range(2, longest + 1):
        at = at[at + length - 1 < len(words.joined)]
        at = at[words.joined[at + length - 2]]
        yield length, at


def _rotated(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """The 64-bit xxHash of each span of bytes; `data` goes on for at least seven bytes after the last span."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = int(starts.min())
    data, starts, ends = data[first : int(ends.max()) + 8], starts - first, ends - first
    sizes = ends - starts
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from each place on
    h = np.uint64(seed) + _P5 + sizes.astype(np.uint64)
    for lane in range(3):
        some = np.flatnonzero(sizes >= 8 * lane + 8)
        h[some] = _rotated(h[some] ^ _rotated(lanes[starts[some] + 8 * lane] * _P2, 31) * _P1, 27) * _P1 + _P4
    some = np.flatnonzero(sizes & 4)
    half = lanes[starts[some] + (sizes[some] & ~7)] & np.uint64(0xFFFFFFFF)
    h[some] = _rotated(h[some] ^ half * _P1, 23) * _P2 + _P3
    for byte in range(3):
        some = np.flatnonzero((sizes & 3) > byte)
        h[some] = _rotated(h[some] ^ data[starts[some] + (sizes[some] & ~3) + byte].astype(np.uint64) * _P5, 11) * _P1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    h ^= h >> np.uint64(32)
    view = memoryview(data)
    for i in np.flatnonzero(sizes >= 32).tolist():
        h[i] = xxhash.xxh64_intdigest(view[starts[i] : ends[i]], seed)
    return h


def crc_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of bytes."""
    order = np.argsort(starts - ends, kind="stable")  # longest first, so that those which go on come first
    places, sizes = starts[order], (ends - starts)[order]
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    more = np.searchsorted(-sizes, -np.arange(1, 65), side="right")
    for byte, count in enumerate(more.tolist()):
        if not count:
            break
        part = crc[:count]
        crc[:count] = _CRC[(part ^ data[places[:count] + byte]) & 255] ^ (part >> 8)
    found = np.empty_like(crc)
    found[order] = ~crc
    view = memoryview(data)
    for i in order[: np.searchsorted(-sizes, -64)].tolist():
        found[i] = zlib.crc32(view[starts[i] : ends[i]])
    return found


def _equal(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the spans that start at `a` and `b` hold the same bytes."""
    same = np.ones(len(a), bool)
    left = np.arange(len(a))
    for byte in range(min(int(sizes.max(initial=0)), 64)):
        left = left[sizes[left] > byte]
        same[left] &= data[a[left] + byte] == data[b[left] + byte]
    view = memoryview(data)
    for i in np.flatnonzero(same & (sizes > 64)).tolist():
        same[i] = view[a[i] : a[i] + sizes[i]] == view[b[i] : b[i] + sizes[i]]
    return same


def intern(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal spans alike: the number of each span, and one span for each number.

    An open-addressed table holds a span per place. A span whose key leads to a taken place shares it if their bytes are
    the same, and otherwise tries the next place.
    """
    size = 1 << (2 * len(keys)).bit_length()
    table = np.full(size, -1, np.int64)
    place = (keys & np.uint64(size - 1)).astype(np.int64)
    left = np.arange(len(keys))
    while len(left):
        at = place[left]
        free = table[at] < 0
        table[at[free]] = left[free]
        owner = table[at]
        same = (keys[left] == keys[owner]) & (ends[left] - starts[left] == ends[owner] - starts[owner])
        check = np.flatnonzero(same & (owner != left))
        one, other = left[check], owner[check]
        same[check] = _equal(data, starts[one], starts[other], ends[one] - starts[one])
        left = left[~same]
        place[left] = (place[left] + 1) & (size - 1)
    taken = np.flatnonzero(table >= 0)
    number = np.zeros(size, np.int64)
    number[taken] = np.arange(len(taken))
    return number[place], table[taken]
