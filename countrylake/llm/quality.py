"""Document quality from preference pairs: a Bradley-Terry ranking of text statistics and hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countrylake.llm.hashing import slices, word_hashes
from countrylake.operators.records import surrogate_key
from countrylake.session import ensure_checkpoint_dir, ship_to_executors

THRESHOLD = 0.7  # the score at the chosen quantile
_STATISTICS, _BUCKETS = 9, 256  # text statistics, and shares of words by hash
_WIDTH = _STATISTICS + _BUCKETS
_BLOCK, _FEW = 5000, 300  # labelled texts that learn together, and how many of these are of either kind at least
_KINDS = np.zeros((4, 256), bool)  # upper case, digits, sentence marks, other signs
_KINDS[0, 65:91] = _KINDS[1, 48:58] = _KINDS[2, [33, 39, 44, 45, 46, 58, 59, 63]] = True
_KINDS[3, 33:127] = True
_KINDS[3, 97:123] = False
_KINDS[3] &= ~_KINDS[:3].any(axis=0)


def text_statistics(texts: list[str | bytes | None]) -> np.ndarray:
    """One row per text: shares of character kinds, exclamation marks, word length, repetition, and words by hash."""
    found = [np.zeros((0, _WIDTH))]
    for _, run in slices(texts):
        data = np.frombuffer(b" ".join(run) + b" ", np.uint8)
        starts = np.cumsum([0] + [len(x) + 1 for x in run[:-1]])
        sizes = np.array([max(len(x), 1) for x in run])
        kinds = [np.add.reduceat(kind[data], starts, dtype=np.int64) / sizes for kind in [*_KINDS, np.arange(256) == 33]]
        words, first = word_hashes(run)
        counts = np.maximum(np.diff(first), 1)
        distinct = np.array([max(len(np.unique(words[a:b])), 1) for a, b in zip(first[:-1], first[1:], strict=True)])
        own = np.stack([*kinds, np.log(distinct / counts), np.log1p(np.diff(first)), np.log(sizes / counts), distinct / counts], 1)
        texts_of = np.repeat(np.arange(len(run)), np.diff(first))
        buckets = np.bincount(texts_of * _BUCKETS + (words >> np.uint64(56)).astype(np.int64), minlength=len(run) * _BUCKETS)
        shares = np.sqrt(buckets.reshape(-1, _BUCKETS) / counts[:, None])
        found.append(np.concatenate([own, shares], 1))
    return np.concatenate(found)


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    slope: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Scores between 0 and 1; 0.7 stands at the quantile that the labels set."""
        parts = [self.worth(text_statistics(run)) for _, run in slices(texts)]  # a slice at a time, to hold less
        worth = np.concatenate([np.zeros(0), *parts])
        bias = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(self.slope * (worth - self.cut) + bias, -30, 30)))

    def scaled(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.centre) / self.spread, -6, 6)

    def worth(self, statistics: np.ndarray) -> np.ndarray:
        return self.scaled(statistics) @ self.weights


def _scale(mean: np.ndarray, deviation: np.ndarray) -> QualityModel:
    spread = deviation + 1e-6
    spread[_STATISTICS:] = 4 * spread[_STATISTICS:] + 1e-2  # single words count for less than how a text is written
    return QualityModel(mean, spread, np.zeros(_WIDTH), 0.0, 1.0)


def _rank(x: np.ndarray, y: np.ndarray, pairs: int, steps: int) -> np.ndarray:
    """Weights under which the better text of a pair ranks higher; every text stands in a pair."""
    random, pairs = np.random.default_rng(3), max(pairs, len(y))

    def dealt(rows: np.ndarray) -> np.ndarray:
        return np.concatenate([random.permutation(rows) for _ in range(-(-pairs // len(rows)))])[:pairs]

    good, bad = (dealt(np.flatnonzero(y == k)) for k in (1, 0))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        worth = x @ weights
        miss = 1 / (1 + np.exp(np.clip(worth[good] - worth[bad], -30, 30)))
        pull = np.bincount(good, miss, len(y)) - np.bincount(bad, miss, len(y))
        weights += 0.5 * (pull @ x / pairs - 1e-4 * weights)
    return weights


def _borders(good: int, bad: int) -> list[int]:
    """Places, from 0, in the order of worth: on either side of the cut, and in the middle of what lies above it."""
    return [max(bad - 1, 0), min(bad, good + bad - 1), bad + (good - 1) // 2, bad + good // 2]


def _set_cut(model: QualityModel, borders: list[float]) -> QualityModel:
    below, above, *middle = borders
    model.cut = (below + above) / 2
    model.slope = 4.0 / max(sum(middle) / 2 - model.cut, 1e-6)
    return model


def train_quality_model(texts: list[str], labels: list[int], pairs: int = 40_000, steps: int = 400) -> QualityModel:
    """Learn weights under which the better text of a pair ranks higher, then put the cut at the share of bad labels."""
    x, y = text_statistics(texts), np.array(labels, int)
    if not len(y) or y.min() == y.max():
        return QualityModel(np.zeros(_WIDTH), np.ones(_WIDTH), np.zeros(_WIDTH), 0.0, 1.0)
    model = _scale(x.mean(axis=0), x.std(axis=0))
    model.weights = _rank(model.scaled(x), y, pairs, steps)
    worth = np.sort(model.worth(x))
    return _set_cut(model, worth[_borders(int(y.sum()), int((y == 0).sum()))].tolist())


def _unpacked(statistics: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(statistics), np.float32).reshape(-1, _WIDTH).astype(float)


def _labelled_statistics(documents: DataFrame, labels: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The statistics of each different labelled text and whether it is good: name, x, good."""

    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([row.tobytes() for _, run in slices(batch.tolist()) for row in text_statistics(run).astype(np.float32)])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    measured = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.sha2(text, 256).alias("name"), F.pandas_udf(measure, "binary")(text).alias("x")
    )
    known = labels.select(F.col(id_column).alias("id"), (F.col("quality").cast("int") > 0).cast("int").alias("good"))
    return measured.join(known.where("good IS NOT NULL"), "id").select("name", "x", "good").distinct()


def _moments(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and mean square of each statistic, rounded so that the order of rows doesn't show."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((3, _WIDTH))
        for batch in batches:
            if len(batch):
                x = _unpacked(batch["x"])
                total += [np.full(_WIDTH, len(x)), x.sum(axis=0), (x**2).sum(axis=0)]
        yield pd.DataFrame({"i": np.arange(_WIDTH), "n": total[0], "first": total[1], "second": total[2]})

    sums = rows.select("x").mapInPandas(add_up, "i int, n double, first double, second double").groupBy("i")
    found = sums.agg(F.sum("first") / F.sum("n"), F.sum("second") / F.sum("n")).orderBy("i").collect()  # a row per statistic
    return tuple(np.round([r[k] for r in found], 12) for k in (1, 2))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, pairs: int = 40_000, steps: int = 400, id_column: str = "doc_id", text_column: str = "text"
) -> QualityModel:
    """Train on the whole texts of all labels (id, quality).

    Texts are measured where they lie, and only their statistics go to the labels. These are dealt out in blocks of a few
    thousand, each of which ranks `pairs` pairs of its own; the model has the mean of their weights. Where one kind of
    label is rare, several blocks learn from the same ones. The cut is at the share of bad labels among all labelled
    texts. Labels that are null or whose document is missing teach nothing, and a repeated text counts once.
    """
    spark = documents.sparkSession
    ship_to_executors(spark)
    ensure_checkpoint_dir(spark)
    rows = _labelled_statistics(documents, labels, id_column, text_column).checkpoint()
    sizes = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return train_quality_model([], [])
    mean, square = _moments(rows)
    model = _scale(mean, np.sqrt(np.maximum(square - mean**2, 0)))

    def learn(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["name", "good"])
        x, y = model.scaled(_unpacked(block["x"])), block["good"].to_numpy()
        weights = _rank(x, y, pairs, steps) if y.min() < y.max() else np.zeros(_WIDTH)
        return pd.DataFrame({"i": np.arange(_WIDTH), "weight": weights})

    blocks = -(-sum(sizes.values()) // _BLOCK)
    copies = {good: min(blocks, -(-_FEW * blocks // n)) for good, n in sizes.items()}
    copy = F.explode(F.sequence(F.lit(1), F.when(F.col("good") == 1, copies[1]).otherwise(copies[0])))
    dealt = rows.withColumn("copy", copy).withColumn("block", F.pmod(F.xxhash64("name") % blocks + F.col("copy"), F.lit(blocks)))
    learnt = dealt.groupBy("block").applyInPandas(learn, "i int, weight double").groupBy("i").agg(F.avg("weight").alias("weight"))
    weights = np.round([r["weight"] for r in learnt.orderBy("i").collect()], 12)
    model = QualityModel(model.centre, model.spread, weights, 0.0, 1.0)

    def value(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.worth(_unpacked(batch)))

    places = _borders(sizes[1], sizes[0])
    ordered = surrogate_key(rows.select(F.pandas_udf(value, "double")("x").alias("worth")), ["worth"], "place")
    found = {r["place"] - 1: r["worth"] for r in ordered.where(F.col("place").isin([p + 1 for p in places])).collect()}
    return _set_cut(model, [found[p] for p in places])


def score_quality(documents: DataFrame, model: QualityModel, text_column: str = "text", score: str = "score") -> DataFrame:
    """Add each whole text's score; null counts as empty. An existing column of the score's name is replaced."""

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.scores(batch.tolist()))

    ship_to_executors(documents.sparkSession)
    return documents.withColumn(score, F.pandas_udf(run, "double")(F.col(text_column).cast("string")))
