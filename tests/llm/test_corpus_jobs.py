"""Corpus jobs and the pipeline over whole tables, against plain restatements of what they return."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from folders import data_folder
from pyspark.sql import functions as F
from test_corpus import documents
from tokenizers import Tokenizer

import corpus_pipeline
from countrylake.llm import queries
from countrylake.session import read_table


@pytest.fixture(scope="module")
def stored(spark):
    return {r["doc_id"]: r for r in read_table(spark, data_folder("sf0.001"), "documents").collect()}


def in_fold(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def plain_cards(text):
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()][::-1]
        doubled = [2 * d - 9 * (d > 4) for d in digits[1::2]]
        if 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0:
            yield m.start(), 2, m.end()


def test_packed_pieces_have_the_checksums_of_their_ids(spark, stored):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(int), defaultdict(list)
    ids = {i: np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4") for i, r in stored.items()}
    for r in queries.packed_documents(spark, data_folder("sf0.001")).collect():
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(own[r["start"] : r["start"] + r["length"]].tobytes())
        pieces[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces == {i: len(own) for i, own in ids.items()}
    for held in sequences.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_models_hold_out_their_folds(spark, stored):
    quality = queries.document_quality(spark, data_folder("sf0.001")).collect()
    assert {r["doc_id"]: r["held_out"] for r in quality} == {i: in_fold(i, 4, 2) for i in stored}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in quality)
    languages = queries.document_languages(spark, data_folder("sf0.001")).collect()
    held = [r for r in languages if r["held_out"] and stored[r["doc_id"]]["lang"] and r["lang_pred"] != "und"]
    assert {r["doc_id"]: r["held_out"] for r in languages} == {i: in_fold(i, 5, 0) for i in stored}
    assert np.mean([r["lang_pred"] == stored[r["doc_id"]]["lang"] for r in held]) >= 0.9


def test_mixing_stage_repeats_rows_whose_ids_are_missing(spark):
    texts = [f"t{i} " * (i % 90 + 1) for i in range(400)] + ["", None]
    docs = documents(spark, texts, sources=("a", "b")).withColumn("doc_id", F.when(F.col("doc_id") % 2 > 0, F.col("doc_id") % 7))
    mixed = corpus_pipeline.mix(spark, docs, "")
    copies = Counter(r["text"] for r in mixed.collect())
    assert mixed.columns == docs.columns and copies[""] == copies[None] == 1
    assert set(copies.values()) == {1, 2} and sum(copies.values()) > 402


def test_pipeline_packs_what_its_stages_keep(spark, stored):
    packed = corpus_pipeline.run(spark, data_folder("sf0.001")).collect()
    assert 0 < len({r["doc_id"] for r in packed}) < len(stored) and {r["doc_id"] for r in packed} <= set(stored)
    starts = Counter((r["doc_id"], r["start"]) for r in packed)
    assert max(starts.values()) <= 2 and all(r["offset"] + r["length"] <= 1024 for r in packed)
