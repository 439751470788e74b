"""Language identification with averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countrylake.llm.hashing import slices
from countrylake.llm.samples import hashed_sample

BUCKETS, WIDTH = 1 << 14, 16
_CLEAN = np.full(256, 32, np.uint8)  # all but letters and bytes beyond ASCII is a break
_CLEAN[97:123] = _CLEAN[65:91] = np.arange(97, 123)
_CLEAN[128:] = np.arange(128, 256)


def _subwords(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of three bytes, word breaks included, and where each text's begin."""
    data = _CLEAN[np.frombuffer(b"  ".join(run) + b"   ", np.uint8)].astype(np.uint32)
    code = data[:-2] * np.uint32(65536) + data[1:-1] * np.uint32(256) + data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(18), np.cumsum([0] + [len(x) + 2 for x in run[:-1]])


@dataclass
class LanguageModel:
    languages: list[str]
    embedding: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        scores = (self.embedding @ self.weights).astype(np.float32)
        found = [np.zeros((0, len(self.languages)))]
        for _, run in slices(texts):
            buckets, starts = _subwords(run)
            sums = np.stack([np.add.reduceat(column[buckets], starts, dtype=np.float64) for column in scores.T.copy()], 1)
            sizes = np.diff(np.append(starts, len(buckets)))
            found.append(_softmax(sums / sizes[:, None] / self.temperature))
        return np.concatenate(found)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train_language_model(texts: list[str], languages: list[str], epochs: int = 12, rate: float = 4.0) -> LanguageModel:
    """Stochastic gradient descent on single documents; a fifth of them sets the temperature and the rejection bound."""
    known = sorted(set(languages)) or ["und"]
    y = np.array([known.index(x) for x in languages], int)
    features = []
    for text in texts:
        buckets, counts = np.unique(_subwords([text.encode("utf-8", "surrogatepass")])[0], return_counts=True)
        features.append((buckets, counts / counts.sum()))
    random = np.random.default_rng(5)
    model = LanguageModel(known, random.normal(0, 0.1, (BUCKETS, WIDTH)), np.zeros((WIDTH, len(known))))
    held = np.arange(len(y)) % 5 == 4
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(np.flatnonzero(~held)):
            buckets, share = features[i]
            hidden = share @ model.embedding[buckets]
            error = _softmax((hidden @ model.weights)[None])[0]
            error[y[i]] -= 1
            back = model.weights @ error
            model.weights -= step * np.outer(hidden, error)
            model.embedding[buckets] -= step * np.outer(share, back)
    if held.any():
        logits = np.array([features[i][1] @ model.embedding[features[i][0]] @ model.weights for i in np.flatnonzero(held)])

        def loss(t: float) -> float:
            return -np.log(_softmax(logits / t)[np.arange(len(logits)), y[held]] + 1e-12).mean()

        model.temperature = min((0.25, 0.5, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
        best = _softmax(logits / model.temperature)
        right = best[best.argmax(axis=1) == y[held]]
        model.reject_below = float(np.quantile(right.max(axis=1), 0.001)) if len(right) else 0.0
    return model


def fit_language_model(labelled: DataFrame, most_documents: int = 3000) -> LanguageModel:
    """Train on at most `most_documents` rows (text, lang), chosen by the hash of their text, whole texts."""
    rows = hashed_sample(labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang"), "text", most_documents)
    return train_language_model([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_language(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add lang_pred, score and rejected; text that is null or has no letter gets `und` with score 0.

    `rejected` marks scores below almost all those of right predictions in training.
    """

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = batch.tolist()
            scores = model.probabilities(rows)
            best = scores.max(axis=1)
            named = [
                model.languages[i] if t and any(map(str.isalpha, t)) else "und" for i, t in zip(scores.argmax(1), rows, strict=True)
            ]
            score = np.where(np.array(named, object) == "und", 0.0, best)
            yield pd.DataFrame({"lang_pred": named, "score": score, "rejected": score < model.reject_below})

    result = F.pandas_udf(predict, "lang_pred string, score double, rejected boolean")
    return documents.withColumn("_language", result(F.col(text_column).cast("string"))).select(
        *[F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score", "rejected")], "_language.*"
    )


def fold(id_column: Column, folds: int) -> Column:
    """The fold of a row by the CRC-32 of its id."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds
