"""Resampling, byte-level BPE and collocations against plain versions on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from countrylake.llm import collocations as phrases
from countrylake.llm import ngrams
from countrylake.llm.bpe import PATTERN, Vocabulary, encode_documents, multilingual_vocabulary, pre_tokens
from countrylake.llm.collocations import _SCORE, collocations
from countrylake.llm.importance import resample

SCHEMA = "doc_id long, text string, lang string, words int, score string"
UPPER = {i: i + 32 for i in range(65, 91)}
ODD = [None, "", " \n ", "One", "É É é", "a" * 70 + " b", "x\x00y z", "same same same " * 400, "1,2;3"]


def made_up(count, seed=3, size=60):
    draw = random.Random(seed)
    words = ["Alpha", "beta", "gamma", "été", "of", "the", "über", "漢字", "w1"]
    ends = [" ", " ", " ", "  ", ", ", ".\n", "-", "\t"]
    return ["".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randint(0, size))) for _ in range(count)]


def frame(spark, texts, langs=("en", None, "de")):
    return spark.createDataFrame([(i, t, langs[i % len(langs)], 7, "mine") for i, t in enumerate(texts)], SCHEMA)


def test_spans_are_numbered_by_their_bytes():
    texts = [t.encode() for t in [*made_up(40), "x" * 100, "x" * 99 + "y", "x" * 100]]
    words = ngrams.split_words(texts, np.frombuffer(b" \t\n", np.uint8))
    found = [(words.starts[at], words.ends[at + k - 1]) for k, at in ngrams.runs(words, 0, len(words.starts), 3)]
    starts, ends = map(np.concatenate, zip(*found, strict=True))
    spans = [bytes(words.data[a:b]) for a, b in zip(starts, ends, strict=True)]
    keys = ngrams.hash_spans(words.data, starts, ends, 9)
    assert keys.tolist() == [xxhash.xxh64_intdigest(s, 9) for s in spans]
    assert ngrams.crc_spans(words.data, starts, ends).tolist() == [zlib.crc32(s) for s in spans]
    for hashes in (keys, keys % np.uint64(3)):  # the second sends most spans to the same places
        numbers, first = ngrams.intern(words.data, starts, ends, hashes)
        assert [spans[first[n]] for n in numbers] == spans and len(first) == len(set(spans))


@pytest.mark.parametrize("block", [1 << 16, 7])
def test_resampling_matches_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(ngrams, "BLOCK", block)
    monkeypatch.setattr("countrylake.llm.importance.BLOCK", block)
    texts, target = ODD + made_up(150), made_up(10, seed=8) + [None]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        grams = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]

    found = [features(t) for t in texts]
    s, t = Counter(b for _, bs in found for b in bs), Counter(b for x in target for b in features(x)[1])
    total_s, total_t = s.total() + 10_000, t.total() + 10_000
    weights = [sum(math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in bs) for _, bs in found]
    noise = [int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) for i in range(len(texts))]
    scores = [w + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))) for w, h in zip(weights, noise, strict=True)]
    able = sorted((i for i, (n, _) in enumerate(found) if n >= 20), key=lambda i: (-scores[i], i))
    ranks = {i: place + 1 for place, i in enumerate(able[: 20 * len(able) // 100])}
    rows = resample(frame(spark, texts), frame(spark, target), percent=20).orderBy("doc_id").collect()
    assert [(r["n_features"], r["weight"], r["score"], r["rank"]) for r in rows] == [
        (len(bs), w, x, ranks.get(i)) for i, ((_, bs), w, x) in enumerate(zip(found, weights, scores, strict=True))
    ]


def test_resampling_draws_rows_without_an_id(spark):
    rows = spark.createDataFrame([(None, "some words of text " * 9)] * 40, "doc_id long, text string")
    drawn = resample(rows, rows, percent=10).collect()
    assert len(drawn) == 40 and sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3, 4]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(multilingual_vocabulary())


@pytest.fixture(scope="module")
def plain_encoding():
    import tiktoken

    with open(multilingual_vocabulary(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})


def test_every_token_has_a_place_of_its_own(vocabulary):
    assert all(vocabulary.rank(token) == rank for rank, token in vocabulary.tokens.items())
    assert len(set(vocabulary._places)) == len(vocabulary.tokens) and None not in vocabulary._places
    assert [vocabulary.rank(x) for x in (b"", b"\xff\xfe\xfd", b"notatokenatall", b"x" * 10**6)] == [None] * 4


def test_encoding_matches_a_plain_encoder(vocabulary, plain_encoding):
    draw = random.Random(6)  # made-up strings of characters that split in different ways
    signs = list("abcxyzé  \n\t\x85\x1c 'stre'lld.,!12½٣ⅷ三漢かな한😀́\xa0")
    for i in range(8000):
        text = "".join(draw.choice(signs[:22] if i % 2 else signs) for _ in range(draw.randint(0, 30)))
        ids = list(chain.from_iterable(map(vocabulary.encode, pre_tokens(text))))
        assert ids == plain_encoding.encode_ordinary(text), ascii(text)


def test_documents_survive_encoding_and_decoding(spark, vocabulary, plain_encoding):
    texts = [*ODD, *made_up(30), "<|endoftext|>", " " * 100_000, "ab" * 50_000]
    rows = encode_documents(frame(spark, texts), vocabulary).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        assert row["decoded"].decode() == (text or "") and row["ids"] == plain_encoding.encode_ordinary(text or "")


def best_phrases(texts, langs, least, most):
    counts, totals = Counter(), Counter()
    for i, text in enumerate(texts):
        lang = langs[i % len(langs)] or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for (lang, phrase), a in counts.items():
        longer = [n for (other, p), n in counts.items() if other == lang and len(p) == 3 and phrase in (p[:2], p[1:])]
        if len(phrase) == 1 or a < least or any(n >= least and 2 * n >= a for n in longer):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, cut = min((10**6 * a * a // (x * y), k) for k, (x, y) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), *cuts[cut]))
    return {
        (lang, place, phrase.decode(), -a, x, y, totals[lang], -score)
        for lang, rows in found.items()
        for place, (score, a, phrase, x, y) in enumerate(sorted(rows)[:most], 1)
    }


@pytest.mark.parametrize(("slots", "shards"), [(1 << 24, 4), (1 << 14, 3)])
def test_collocations_match_plain_counts(spark, slots, shards):
    texts = ODD + made_up(250)
    rows = collocations(frame(spark, texts).repartition(5), most=40, shards=shards, slots=slots).collect()
    assert set(map(tuple, rows)) == best_phrases(texts, ("en", None, "de"), 10, 40) and len(rows) > 60


@pytest.mark.parametrize("held", [1 << 25, 1 << 18])
def test_frequent_phrases_are_sent_packed(monkeypatch, held):
    monkeypatch.setattr(phrases, "_HELD", held, raising=False)  # with the smaller one, a task sends its phrases in several turns
    monkeypatch.setattr(phrases, "_SLICE", 1 << 15)
    draw = random.Random(4)
    texts = [" ".join(f"wört{draw.randint(0, 400)}" for _ in range(200)) for _ in range(150)]
    langs = ["en", "de", "en"] * 50
    counted = Counter()
    for lang, words in zip(langs, map(str.split, texts), strict=True):
        counted.update((lang, " ".join(words[i : i + k]), k) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        counted[lang, "", 0] += len(words)
    everything = np.full(1 << 14, 255, np.uint8)  # all phrases look frequent
    sent = list(phrases._frequent_phrases(everything, 2, 3)(iter([pa.RecordBatch.from_pydict({"lang": langs, "text": texts})])))
    assert sum(batch.nbytes for batch in sent) < sum(len(phrase.encode()) for _, phrase, _ in counted) / 2
    rows = pa.Table.from_batches(sent).sort_by([("part", "ascending"), ("lang", "ascending")])
    found = [row for batch in phrases._total(2)(iter(rows.to_batches(max_chunksize=100))) for row in batch.to_pylist()]
    expected = {(*key, n) for key, n in counted.items() if n >= 2}
    assert {tuple(row.values()) for row in found} == expected and len(found) == len(expected)


def test_scores_are_exact_beyond_64_bits(spark):
    draw = random.Random(2)
    rows = []
    for _ in range(300):
        a = draw.randint(1, 10 ** draw.randint(2, 14))
        rows.append((a, a * draw.randint(1, 9) + draw.randint(0, 3), a + draw.randint(0, 5)))
    found = spark.createDataFrame(rows, "a long, l long, r long").selectExpr("a", "l", "r", f"{_SCORE} AS score").collect()
    assert all(r["score"] == 10**6 * r["a"] ** 2 // (r["l"] * r["r"]) for r in found)


def test_empty_tables(spark, vocabulary):
    none = frame(spark, []).limit(0)
    assert [x.count() for x in (resample(none, none), encode_documents(none, vocabulary), collocations(none))] == [0, 0, 0]
