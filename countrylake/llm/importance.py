"""Resampling of documents towards a target distribution by hashed word n-gram importance weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countrylake.llm.hashing import slices
from countrylake.llm.ngrams import BLOCK, Words, crc_spans, hash_spans, intern, runs, split_words
from countrylake.operators.records import surrogate_key
from countrylake.session import ensure_checkpoint_dir, ship_to_executors

BUCKETS = 10_000
LONGEST = 3
_GAPS = np.array([b for b in range(128) if not chr(b).isalnum() or chr(b).isupper()], np.uint8)


def _features(words: Words, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of words, the distinct runs' buckets and counts, and every run's first word and slot among them."""
    for first in range(0, len(words.starts), BLOCK):
        found = list(runs(words, first, min(first + BLOCK, len(words.starts)), LONGEST))
        owners = np.concatenate([at for _, at in found])
        starts, ends = words.starts[owners], np.concatenate([words.ends[at + length - 1] for length, at in found])
        slots, spans = intern(words.data, starts, ends, hash_spans(words.data, starts, ends))
        yield crc_spans(words.data, starts[spans], ends[spans]).astype(np.int64) % buckets, np.bincount(slots), owners, slots


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of one to three words of all texts fall into each bucket; null texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, run in slices(batch["text"].tolist()):
                for bucket, counts, _, _ in _features(split_words(run, _GAPS), buckets):
                    total += np.bincount(bucket, counts, buckets).astype(np.int64)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})

    ship_to_executors(texts.sparkSession)
    parts = texts.select(F.col(text_column).cast("string").alias("text")).mapInPandas(count, "bucket int, n long")
    total = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket, however many texts
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's smoothed log ratio of target to source share, in whole thousandths, rounded down."""
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_texts(text: Column, gains: np.ndarray) -> Column:
    """A struct of each text's words, its runs of one to three words, and the sum of their buckets' gains."""

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals = np.zeros((3, len(batch)), np.int64)
            for first, run in slices(batch.tolist()):
                words = split_words(run, _GAPS)
                part = totals[:, first : first + len(run)]
                part[0] += np.bincount(words.text, minlength=len(run))
                for bucket, _, owners, slots in _features(words, len(gains)):
                    part[1] += np.bincount(words.text[owners], minlength=len(run))
                    part[2] += np.bincount(words.text[owners], gains[bucket][slots], len(run)).astype(np.int64)
            yield pd.DataFrame(dict(zip(("n_words", "n_features", "weight"), totals, strict=True)))

    return F.pandas_udf(weigh, "n_words long, n_features long, weight long")(text.cast("string"))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, without replacement, as `target` has them.

    A document's weight is the sum of its n-grams' gains; with Gumbel noise that its id decides, the greatest scores are
    a sample in proportion to the weights, and reruns agree. Returns one row per document: doc_id, n_words, n_features,
    weight, score and rank, which is null where the document isn't drawn. Null texts have no words, features or weight.
    Rows are drawn one by one, so rows that repeat an id have equal noise, and rows without an id share theirs; equal
    scores go by id, missing ones last. Columns other than the id and the text are not read.
    """
    gains = bucket_gains(bucket_counts(documents, text_column), bucket_counts(target, "text"))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2.0**32)))
    ensure_checkpoint_dir(documents.sparkSession)
    scored = (
        documents.select(F.col(id_column).alias("doc_id"), weigh_texts(F.col(text_column), gains).alias("found"), noise.alias("noise"))
        .select("doc_id", "found.*", (F.col("found.weight") + F.col("noise")).alias("score"))
        .checkpoint()
    )
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = surrogate_key(scored.where(able), [F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    ranked = ranked.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("place")
    return ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
