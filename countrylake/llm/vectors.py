"""Near-duplicate vectors by product quantisation: coarse lists, residual codes, exact reranking."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countrylake.llm.graph import connected_components
from countrylake.llm.samples import hashed_sample
from countrylake.session import ensure_checkpoint_dir

_BLOCK = 4096  # stored vectors, and as many searching ones, that one task compares
_FEWEST_LISTS, _MOST_LISTS, _PER_LIST = 32, 512, 2000


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _k_means(x: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(1).permutation(len(x))[:k]].copy()
    for _ in range(steps):
        own = _nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        sizes = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


@dataclass
class VectorIndex:
    """Coarse centres and, for each subspace, the centres of the residuals."""

    centres: np.ndarray
    books: list[np.ndarray]
    reach: float  # the distance of unit vectors at the wanted cosine
    apart: np.ndarray  # distances between the coarse centres

    def probes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own list, and a mask of all lists it must search.

        Of two vectors within reach, at least one lies so near the plane between their centres that it searches the
        other's list; these probes therefore miss no pair.
        """
        distance = (x**2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1) - 2 * x @ self.centres.T
        own = distance.argmin(axis=1)
        return own, distance - distance.min(axis=1, keepdims=True) <= self.reach * self.apart[own] + 1e-9

    def encode(self, residuals: np.ndarray) -> np.ndarray:
        parts = np.array_split(residuals, len(self.books), axis=1)
        return np.stack([_nearest(p, b) for p, b in zip(parts, self.books, strict=True)], axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([b[c] for b, c in zip(self.books, codes.T, strict=True)], axis=1)

    def table_distances(self, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances of whole queries to coded vectors, summed from one table per subspace."""
        total = np.zeros((len(queries), len(codes)))
        for part, book, code in zip(np.array_split(queries, len(self.books), axis=1), self.books, codes.T, strict=True):
            table = (part**2).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * part @ book.T
            total += table[:, code]
        return total


def fit_index(sample: np.ndarray, cosine: float, lists: int = 32, parts: int = 8, codes: int = 64) -> VectorIndex:
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centres = _k_means(sample, lists)
    residuals = sample - centres[_nearest(sample, centres)]
    books = [_k_means(p, codes) for p in np.array_split(residuals, min(parts, sample.shape[1]), axis=1)]
    apart = np.stack([np.linalg.norm(centres - c, axis=1) for c in centres])
    return VectorIndex(centres, books, float(np.sqrt(2 - 2 * cosine)), apart)


def _one_list(length: int, cosine: float) -> VectorIndex:
    """An index that holds all vectors in one list and leaves every decision to the exact cosines."""
    return VectorIndex(np.zeros((1, length)), [np.zeros((1, length))], float(np.sqrt(2 - 2 * cosine)), np.zeros((1, 1)))


def _placed(indexes: dict[int, VectorIndex], cosine: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby("length"):
                index = indexes.get(length) or _one_list(length, cosine)
                x = np.stack(rows["vector"].to_numpy()).astype(float)
                own, probes = index.probes(x / np.linalg.norm(x, axis=1, keepdims=True))
                row, place = np.nonzero(probes)
                yield rows.iloc[row].assign(place=place, home=own[row])

    return run


def _searched(indexes: dict[int, VectorIndex], cosine: float):
    """Links between the searching and the stored vectors of one block pair, as a forest with link counts."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        length, place = int(key[1]), int(key[2])
        index = indexes.get(length) or _one_list(length, cosine)
        rows = rows.sort_values(["stored", "node"], ignore_index=True)
        x = np.stack(rows["vector"].to_numpy()).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        node, copies, home = (rows[c].to_numpy() for c in ("node", "copies", "home"))
        asking = int((~rows["stored"]).sum())
        kept = x[asking:]
        links, label = np.zeros(len(x), np.int64), np.arange(len(x))
        if 0 < asking < len(x):
            centre = index.centres[place]
            codes = index.encode(kept - centre)
            bound = (index.reach + np.linalg.norm(kept - centre - index.decode(codes), axis=1) + 1e-6) ** 2
            probes = index.probes(kept)[1]
            for a in range(0, asking, 512):
                some = slice(a, min(a + 512, asking))
                near = index.table_distances(x[some] - centre, codes) <= bound
                near &= node[some, None] != node[asking:]
                q, s = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                close = near[np.ix_(q, s)] & (x[some][q] @ kept[s].T >= cosine)
                q, s = (y[i] for y, i in zip((q + a, s), np.nonzero(close), strict=True))
                visits = home[q] != place
                once = ~(visits & probes[s, home[q]]) | (node[q] < node[asking + s])  # else found in both lists
                q, s, visits = q[once], s[once], visits[once]
                np.add.at(links, q, copies[asking + s])
                np.add.at(links, asking + s[visits], copies[q[visits]])  # a visitor's link counts for both ends
                s += asking
                while (label[q] != label[s]).any():
                    least = np.minimum(label[q], label[s])
                    np.minimum.at(label, q, least)
                    np.minimum.at(label, s, least)
        used = (links > 0) | (label != np.arange(len(x)))
        return pd.DataFrame({"node": node[used], "other": node[label[used]], "links": links[used]})

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    most_training_vectors: int = 20_000,
) -> DataFrame:
    """Vectors of one label and length whose cosine similarity is at least `cosine`, and the classes these links form.

    Equal vectors are one entry from here on. Each length has an index of its own, trained on at most
    `most_training_vectors` entries, that holds all, in more lists as their number grows; few entries need only one list; table lookups on residual codes discard what cannot be near, given each
    code's own loss, and exact cosines in double precision decide the rest. A long list is dealt out as pairs of blocks,
    so no task holds more than some thousand vectors.

    Returns one row per input row: vec_id, n_links, component_id, kept. Vectors that are null, zero, or hold null or
    non-finite values, and rows without a label, link with nothing.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(label_column).alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < 1e300))
    valid = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").where(
        F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda v: v != 0)
    )
    entries = (
        valid.groupBy("label", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("length", F.size("vector"))
        .checkpoint()
    )
    if entries.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    indexes = {}
    for length, count in entries.groupBy("length").agg(F.count("*").alias("entries")).where(F.col("entries") > _BLOCK).collect():
        sample = hashed_sample(entries.where(F.col("length") == length).select("vector"), "vector", most_training_vectors)
        lists = min(max(_FEWEST_LISTS, count // _PER_LIST), _MOST_LISTS)
        indexes[length] = fit_index(np.array([r["vector"] for r in sample]), cosine, lists)
    kind = entries.schema["label"].dataType.simpleString()
    placed = entries.mapInPandas(
        _placed(indexes, cosine), f"label {kind}, vector array<double>, node long, copies long, length int, place int, home int"
    )
    native = F.col("home") == F.col("place")
    sizes = placed.groupBy("label", "length", "place").agg(
        F.ceil(F.count_if(native) / _BLOCK).cast("int").alias("blocks"), F.ceil(F.count("*") / _BLOCK).cast("int").alias("turns")
    )
    dealt = placed.join(sizes, ["label", "length", "place"]).where("blocks > 0")
    block, turn = (F.pmod(F.xxhash64("node", F.lit(i)), F.col(c)).cast("int") for i, c in enumerate(("blocks", "turns")))
    asking = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(b.alias("block"), turn.alias("turn"), F.lit(False).alias("stored"))
    )
    stored = F.transform(
        F.sequence(F.lit(0), F.col("turns") - 1), lambda t: F.struct(block.alias("block"), t.alias("turn"), F.lit(True).alias("stored"))
    )
    found = (
        dealt.select("label", "length", "place", "vector", "node", "copies", "home", F.inline(F.when(native, F.concat(asking, stored)).otherwise(asking)))
        .groupBy("label", "length", "place", "block", "turn")
        .applyInPandas(_searched(indexes, cosine), "node long, other long, links long")
        .checkpoint()
    )
    copies = valid.join(entries.select("label", "vector", "node", "copies"), ["label", "vector"]).select("vec_id", "node", "copies").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        found.select(F.col("other").alias("a"), F.col("node").alias("b")).unionByName(copies.select(F.col("node").alias("a"), F.col("vec_id").alias("b")))
    )
    counted = copies.join(links, "node", "left").groupBy("vec_id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id")
        .join(counted, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
                F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
    )
