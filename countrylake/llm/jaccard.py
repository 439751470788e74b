"""Exact-threshold Jaccard linking of documents on word shingles with a token-group matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countrylake.llm.graph import connected_components
from countrylake.llm.hashing import mix, shingle_sets
from countrylake.session import ensure_checkpoint_dir

BANDS, ROWS = 32, 5  # a pair at similarity 0.8 shares no band with probability 3e-6, at 0.85 with 7e-9
_BLOCK = 1024  # documents of a bucket that one task compares with as many others
_GROUP = 64  # documents whose tokens are united for the overlap bound
_SEEDS = np.random.default_rng(11).integers(1, 2**32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)


def _band_keys(tokens: np.ndarray) -> np.ndarray:
    """One key per band: the least values of a few multiplicative permutations of the set."""
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    high = (tokens >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(high), 512):
        np.minimum(least, (high[a : a + 512] * _SEEDS).min(axis=1), out=least)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        key = mix(key + column)
    return key.view(np.int64)


def _profiles(words: int):
    """(doc_id, text) to the set's size, a 128-bit key of the set and one min-hash key per band."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, low, high, bands = [], [], [], []
            for tokens in shingle_sets(batch["text"].tolist(), words):
                sizes.append(len(tokens))
                low.append(int(np.bitwise_xor.reduce(mix(tokens)).view(np.int64)) if len(tokens) else 0)
                high.append(int(np.sum(mix(tokens + np.uint64(1)), dtype=np.uint64).view(np.int64)))
                bands.append(_band_keys(tokens) if len(tokens) else np.zeros(0, np.int64))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_shingles": sizes, "low": low, "high": high, "bands": bands}
            )

    return run


def _sets(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [x.tobytes() for x in shingle_sets(batch["text"].tolist(), words)]
            yield pd.DataFrame({"node": batch["doc_id"], "tokens": tokens})

    return run


def _link_buckets(percent: int):
    """Rows sorted by bucket and block pair to links; a bucket may span record batches."""
    keys = ["bucket", "one", "other"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = rows[keys].to_numpy()
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            cuts = [0, *cuts.tolist()]
            yield _links(rows, cuts, percent)
            rest = rows.iloc[cuts[-1] :]
        if rest is not None:
            yield _links(rest, [0, len(rest)], percent)

    return run


def _links(rows: pd.DataFrame, cuts: list[int], percent: int) -> pd.DataFrame:
    nodes, tokens = rows["node"].to_numpy(), rows["tokens"].tolist()
    found = [_forest(nodes[a:b], tokens[a:b], percent) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b - a > 1]
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pd.DataFrame({"a": a, "b": b})


def _forest(nodes: np.ndarray, tokens: list[bytes], percent: int) -> np.ndarray:
    """Links among the documents of one bucket as a forest: each with the first one it is connected to."""
    sets = [np.frombuffer(x, np.uint64) for x in tokens]
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        linked = 100 * both >= percent * (len(sets[0]) + len(sets[1]) - both)
        return nodes.reshape(2, 1) if linked else np.zeros((2, 0), np.int64)
    sizes = np.array([len(x) for x in sets])
    token, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(token)) > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    width = int(shared.sum())
    starts = np.searchsorted(owner, np.arange(len(sets) + 1))
    label = np.arange(len(sets))
    order = np.lexsort((starts[1:] - starts[:-1], sizes))  # similar documents have similar sizes
    for g in range(0, len(sets), _GROUP):
        members = order[g : g + _GROUP]
        matrix = np.zeros((len(members), width), np.float32)
        for i, m in enumerate(members):
            matrix[i, column[starts[m] : starts[m + 1]]] = 1
        union = matrix.any(axis=0)
        counts = np.concatenate([[0], np.cumsum(union[column])])
        bound = counts[starts[1:]] - counts[starts[:-1]]  # no member can share more tokens than the union does
        fits = (100 * bound >= percent * sizes) & (100 * sizes >= percent * sizes[members].min())
        for q in np.flatnonzero(fits & (100 * sizes[members].max() >= percent * sizes)):
            both = matrix[:, column[starts[q] : starts[q + 1]]].sum(axis=1)
            linked = members[100 * both >= percent * (sizes[q] + sizes[members] - both)]
            found = np.unique(label[np.append(linked, q)])
            if len(found) > 1:
                label[np.isin(label, found)] = found[0]
    return np.stack([nodes[label], nodes])[:, label != np.arange(len(sets))]

    return run


def jaccard_components(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Each document's set size and the smallest id it reaches over links of at least `percent` % Jaccard similarity.

    Documents with equal shingle sets are one entry from here on. Similar entries fall into common buckets by banded
    min-hashes; inside a bucket they form groups with a united token set, a document's overlap with that set bounds its
    similarity to every member, and only groups that can hold a link are opened and compared exactly. A bucket of any
    size is dealt out as pairs of blocks, and each task returns a forest of links, never all pairs.

    Returns one row per input row: doc_id, n_shingles, component_id. Null and empty texts have no shingles and no
    links; rows without an id keep a null component.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    profiles = texts.mapInPandas(
        _profiles(words), "doc_id long, n_shingles long, low long, high long, bands array<long>"
    ).checkpoint()
    keys = ["n_shingles", "low", "high"]
    known = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    entries = known.groupBy(*keys).agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    members = entries.select(F.col("first.doc_id").alias("node"), F.explode("first.bands").alias("bucket")).checkpoint()
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.sum(F.xxhash64("node") % 2**40).alias("who"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("also"))
        .where("size > 1")
        .groupBy("size", "who", "also")  # buckets with the same documents count once
        .agg(F.min("bucket").alias("bucket"))
    )
    chosen = members.join(buckets.select("bucket", "size"), "bucket").checkpoint()
    sets = (
        texts.join(chosen.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .mapInPandas(_sets(words), "node long, tokens binary")
    )
    links = (
        chosen.select("bucket", "node", *_block_pairs(F.col("size")))
        .join(sets, "node")
        .repartition("bucket", "one", "other")
        .sortWithinPartitions("bucket", "one", "other")
        .mapInPandas(_link_buckets(percent), "a long, b long")
    )
    copies = known.join(entries.select(*keys, F.col("first.doc_id").alias("a")), keys).select(
        "a", F.col("doc_id").alias("b")
    )
    components = connected_components(links.unionByName(copies))
    return (
        profiles.select("doc_id", "n_shingles")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def _block_pairs(size: Column) -> list[Column]:
    """The pairs of blocks in which a document of a bucket of this size takes part."""
    blocks = F.ceil(size / _BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(3)), blocks).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda x: F.struct(F.least(x, own).alias("one"), F.greatest(x, own).alias("other"))
    )
    return [F.inline(pairs)]
