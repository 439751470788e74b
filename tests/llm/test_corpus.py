"""Corpus operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_similar
from countrylake.llm import packing, vectors
from countrylake.llm.boilerplate import remove_shared_lines
from countrylake.llm.exact import exact_duplicates
from countrylake.llm.graph import connected_components
from countrylake.llm.jaccard import jaccard_components
from countrylake.llm.language import identify_language, train_language_model
from countrylake.llm.licences import license_report
from countrylake.llm.mixing import mix_sources
from countrylake.llm.packing import _encoders, best_fit, default_vocabulary, pack_documents
from countrylake.llm.quality import fit_quality_model, score_quality, text_statistics, train_quality_model
from countrylake.llm.vectors import near_duplicate_vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, bucket string"


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, None, sources[i % len(sources)], None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    found = [None, "", "  \n", "One", "one", "One two three", "é ü", "x" * 9000, " ".join(["same"] * 3000)]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.randint(20, 120))]
        for edits in (0, 0, 1, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            found.append(" ".join(copy))
    return found


def smallest_reachable(count, links):
    label = list(range(count))
    for _ in range(count):
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    return label


def test_components_of_long_paths_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_jaccard_components_match_all_pairs(spark, texts, words, percent):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    rows = jaccard_components(documents(spark, texts), words=words, percent=percent).orderBy("doc_id").collect()
    assert [r["n_shingles"] for r in rows] == [len(s) for s in sets]
    assert [r["component_id"] for r in rows] == smallest_reachable(len(sets), links)


def test_jaccard_pairs_whose_ids_have_equal_hash_sums(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(200)) for c in "ab")
    rows = [(1550, one), (2666, one + " end"), (3068, other), (3673, other + " end")]
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {1550: 1550, 2666: 1550, 3068: 3068, 3673: 3068}


def test_one_of_similar_stays_without_unique_ids(spark, scratch_dir):
    one, other, third = (" ".join(f"{c}{i}" for i in range(200)) for c in "abc")
    rows = [(7, one), (7, one), (3, one + " end"), (None, one), (None, other), (None, other), (5, third), (5, third), (5, "else"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch_dir}/documents")
    left = keep_one_of_similar(spark, spark.read.parquet(f"{scratch_dir}/documents"), "").collect()
    assert Counter(map(tuple, left)) == Counter([(3, one + " end"), (None, other), (5, third), (5, "else"), (None, None)])


def test_exact_duplicates(spark, texts):
    groups = Counter(t or "" for t in texts)
    last = {t or "": i for i, t in enumerate(texts)}
    for r in exact_duplicates(documents(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        assert (r["keep_id"], r["group_size"], r["kept"]) == (last[text], groups[text], last[text] == r["doc_id"])
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_rows_without_unique_ids_are_decided_one_by_one(spark):
    rows = [(7, "same"), (7, "same"), (3, "same"), (None, "x"), (None, "x"), (None, "the apache license version 2"), (5, "under the mit license"), (5, "y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_duplicates(frame).collect() if r["kept"])
    assert kept == Counter([(7, 7, 3), (None, None, 2), (None, None, 1), (5, 5, 1), (5, 5, 1)])
    labels = Counter((r["doc_id"], r["labels"], r["n_base"]) for r in license_report(frame).collect())
    assert labels[None, "apache-2", 1] == labels[5, "mit", 1] == labels[5, "", 0] == 1 and sum(labels.values()) == len(rows)


def test_licenses(spark):
    texts = [
        None, "", "cc", "Released under the MIT License. Under the MIT-License", "CC BY-NC 4.0 cc by nc", "the mit license",
        "This work is now licensed under the GNU General Public License, version 3.", "Apache License, Version 2.0",
    ]
    rows = license_report(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["n_base"] for r in rows] == [0, 0, 0, 2, 2, 0, 0, 1]
    assert [r["first_word"] for r in rows] == [None, None, None, 1, 0, None, None, 0]
    assert [r["last_word"] for r in rows] == [None, None, None, 5, 5, None, None, 0]
    assert [r["labels"] for r in rows][3:] == ["mit", "cc-by-nc", "", "gpl-3", "apache-2"]
    assert [r["n_words"] for r in rows][:4] == [0, 0, 1, 9]


def test_licenses_that_differ_in_one_word(spark):
    by = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    header = "GNU {}General Public License as published by the Free Software Foundation{} version {}"
    work = "This work is licensed under the GNU {}General Public License{}."
    deal = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal {} the Software without restriction"
    )
    expected = {
        by.format(""): "cc-by", by.format("-NonCommercial"): "cc-by-nc", by.format("-ShareAlike"): "cc-by-sa",
        by.format("-Non-Commercial-Share Alike"): "cc-by-nc-sa", by.format("-NoDerivatives"): "cc-by-nd",
        "licensed under CC BY-SA 3.0": "cc-by-sa",
        header.format("", "; either", "2 of the License"): "gpl-2", header.format("", ", either", "3 of the License"): "gpl-3",
        header.format("", ", either", "3, or (at your option) any later version"): "gpl-3",
        header.format("", ";", "2 of the License"): "gpl-2", header.format("Lesser ", ", either", "3 of the License"): "lgpl-3",
        header.format("Lesser ", "; either", "2.1 of the License"): "lgpl-2.1",
        header.format("Affero ", ", either", "3 of the License"): "agpl-3",
        work.format("", ""): "gpl", work.format("", " version 1"): "gpl", work.format("", " version 2"): "gpl-2",
        work.format("", " v3"): "gpl-3", work.format("", " (GPL) version 3"): "gpl-3", work.format("Lesser ", ", version 3"): "lgpl-3",
        deal.format("in"): "mit", deal.format("with"): "ncsa",
    }
    rows = license_report(documents(spark, list(expected))).orderBy("doc_id").collect()
    assert dict(zip(expected, (r["labels"] for r in rows), strict=True)) == expected


def plain_spans(text):
    email = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    phone = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    found = [(m.start(), 0, m.end()) for m in email]
    found += [(m.start(), 1, m.end()) for m in ip if all(int(p) <= 255 for p in m[0].split("."))]
    return sorted(found + [(m.start(), 3, m.end()) for m in phone if 9 <= len(re.sub(r"\D", "", m[0])) <= 15])


def test_mix_takes_rows_without_unique_ids_one_by_one(spark):
    draw = random.Random(2)
    texts = [f"t{i} " * draw.randint(1, 300) for i in range(900)]
    frame = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") % 5 > 1, F.col("doc_id") % 2 + 1))
    frame = frame.union(frame.where("text LIKE 't7%'"))  # some rows twice
    rows = mix_sources(frame).collect()
    plain = Counter(map(tuple, rows))
    assert len(rows) == frame.count() and plain == Counter(map(tuple, mix_sources(frame.repartition(5)).collect()))
    assert {r["copies"] for r in rows if r["doc_id"] is None} >= {1, 2}
    for source, target in {r["source"]: r["target"] for r in rows}.items():
        assert sum(r["taken"] for r in rows if r["source"] == source) == pytest.approx(target, rel=0.01)


def test_mix_meets_its_targets(spark):
    draw = random.Random(1)
    texts = [None, ""] + ["w " * draw.randint(1, 400) for _ in range(600)]
    frame = documents(spark, texts)
    rows = mix_sources(frame).collect()
    again = {(r["doc_id"], r["copies"]) for r in mix_sources(frame.repartition(5)).collect()}
    assert len(rows) == len(texts) and again == {(r["doc_id"], r["copies"]) for r in rows}
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert sum(r["taken"] for r in rows if r["source"] == source) == pytest.approx(target, rel=0.01)


def test_shared_lines_go_and_columns_stay(spark):
    texts = [f"common line\n\nown {i}" if i < 24 else None for i in range(25)] + ["own 1", ""]
    frame = documents(spark, texts, [f"s{i}" for i in range(12)])
    rows = remove_shared_lines(frame).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [f"\nown {i}" if i < 24 else None for i in range(25)] + ["own 1", ""]
    assert rows[0]["bucket"] == "x" and rows[0]["lines_removed"] == 1
    without_ids = remove_shared_lines(frame.withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.lit(7)))).collect()
    assert Counter(r["text"] for r in without_ids) == Counter(r["text"] for r in rows)
    clashing = frame.selectExpr("*", "'kept' AS id", "'kept' AS key", "'kept' AS `drop`", "'kept' AS line", "'kept' AS row", "9 AS lines_removed")
    again = remove_shared_lines(clashing).orderBy("doc_id").collect()
    assert [r["text"] for r in again] == [r["text"] for r in rows] and again[0]["lines_removed"] == 1
    assert {again[0][c] for c in ("id", "drop", "line", "row")} == {"kept"}


@pytest.mark.parametrize("block", [4096, 7])
def test_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "_BLOCK", block)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 16))
    x = np.concatenate([base, base, base + draw.normal(0, 0.12, base.shape), base + draw.normal(0, 0.16, base.shape)]).astype("f4")
    label = draw.integers(0, 2, len(x))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label, strict=True))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, x[0].tolist(), None), (904, [None] * 16, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in near_duplicate_vectors(frame).collect()}
    assert near.sum() > 40 and len(found) == len(x) + len(odd)
    assert [found[i]["n_links"] for i in range(len(x))] == near.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(len(x))] == smallest_reachable(len(x), np.argwhere(near).tolist())
    assert all(found[i[0]]["component_id"] == i[0] for i in odd)


@pytest.mark.parametrize("block", [4096, 7])
def test_vectors_of_every_length_are_compared(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "_BLOCK", block)
    draw = np.random.default_rng(8)
    rows = [(100 * n + i, v.tolist(), 1) for n in (3, 8, 16) for i, v in enumerate(np.tile(draw.normal(size=(n, n)), (2, 1)))]
    rows += [(i + 50, [2 * x for x in v], label) for i, v, label in rows]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for r in near_duplicate_vectors(frame).collect():
        n, i = divmod(r["vec_id"], 100)
        assert (r["n_links"], r["component_id"]) == (3, 100 * n + i % 50 % n)


def test_best_fit_matches_a_plain_search():
    lengths = np.sort(np.random.default_rng(6).integers(1, 65, 300))[::-1]
    sequence, offset = best_fit(lengths, 64)
    left = []
    for length, s, o in zip(lengths, sequence, offset, strict=True):
        fits = [c for c in left if c >= length]
        if not fits:
            left.append(64)
        assert left[s] == (min(fits) if fits else 64) and o == 64 - left[s]
        left[s] -= length


def test_packing_keeps_every_token(spark, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(default_vocabulary().replace(".tiktoken", ".json"))
    odd = [*texts[:20], " " * 2_000_000, "a" + "\n" * 700_000 + "<|endoftext|> b", "a  b \n\n c\u0085d  e", "<|endoftext|> it's  ", "\x1c\x1d x", "a <|endoftext|>b  <|endoftext|><|endoftext|>\n\nc <|endoftext"]
    pieces = pack_documents(documents(spark, odd), default_vocabulary(), window=256).orderBy("doc_id", "start").collect()
    for i, text in enumerate(odd):
        ids = np.frombuffer(b"".join(p["ids"] for p in pieces if p["doc_id"] == i), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends[p["sequence_id"]]
        ends[p["sequence_id"]] += p["length"]
    assert max(ends.values()) <= 256 and _encoders(default_vocabulary())


@pytest.mark.parametrize("text", ["'same text'", "concat('text ', id)"])
def test_packing_deals_out_rows_without_an_id(spark, monkeypatch, text):
    monkeypatch.setattr(packing, "_GROUP_BYTES", 5500)
    frame = spark.range(2000).selectExpr("CAST(NULL AS LONG) AS doc_id", f"{text} AS text")
    groups = Counter(r["sequence_id"] >> 32 for r in pack_documents(frame, default_vocabulary()).collect())
    assert sum(groups.values()) == 2000 and len(groups) > 30 and max(groups.values()) < 150


def test_models_learn_and_handle_odd_texts(spark):
    model = train_language_model(["the house and the dog"] * 20 + ["das haus und der hund"] * 20, ["en"] * 20 + ["de"] * 20)
    rows = identify_language(documents(spark, [None, "12 3", "", "the dog", "der hund"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", "en", "de"]
    good = [f"A plain sentence about matter number {i}, with some words." for i in range(30)]
    quality = train_quality_model(good + ["@@@ ### $$$ %%%"] * 10, [1] * 30 + [0] * 10)
    rows = score_quality(documents(spark, [None, good[3], "### @@@"]), quality).orderBy("doc_id").collect()
    assert rows[1]["score"] >= 0.7 > rows[2]["score"] and 0 <= rows[0]["score"] <= 1


def test_quality_learns_from_every_label(spark):
    texts = [f"A plain sentence about matter number {i}." for i in range(5900)] + [f"@@@ ### $$$ {i} %%%" for i in range(100)]  # made up
    frame = documents(spark, texts)
    labels = frame.select("doc_id", F.col("text").startswith("A").cast("int").alias("quality"))
    model = fit_quality_model(frame, labels)
    assert np.allclose(model.centre, text_statistics(texts).mean(axis=0), atol=1e-6)
    assert {r["text"] for r in score_quality(frame, model).where("score < 0.7").collect()} == set(texts[5900:])


def test_empty_tables(spark):
    none = documents(spark, []).limit(0)
    no_vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [
        jaccard_components(none), exact_duplicates(none), license_report(none), mix_sources(none),
        remove_shared_lines(none), pack_documents(none, default_vocabulary()), near_duplicate_vectors(no_vectors),
    ]
    assert [r.count() for r in results] == [0] * 7
