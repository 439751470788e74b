"""Phrases whose words belong together, counted by dynamic itemset counting over a corpus cut into shards."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countrylake.llm.hashing import slices
from countrylake.llm.ngrams import Words, hash_spans, intern, runs, split_words
from countrylake.operators.joins import bounded_broadcast
from countrylake.session import ensure_checkpoint_dir, ship_to_executors

SLOTS = 1 << 25  # counters of phrases by hash; more phrases than that cost time, not accuracy
_PART = 1 << 14  # counters that are added up together
_NEVER = 255
_GAPS, _STOPS = np.frombuffer(b" \t", np.uint8), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)
_SLICE = 1 << 22  # bytes of text whose phrases are counted together
_PARTS = 256  # parts of all phrases, each added up by one task
_HELD = 1 << 25  # bytes of counted phrases that a task gathers before it adds them up
# floor(1,000,000 a^2 / (l r)) in exact decimals, as the products may need more than 64 bits
_SCORE = "CAST(1000000 * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) AS DECIMAL(38,0)) div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))"


def _words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        for lang, rows in batch.to_pandas().groupby("lang"):
            for _, texts in slices(rows["text"].tolist(), _SLICE):
                yield lang, split_words(texts, _GAPS, _STOPS)


def _slots(words: Words, at: np.ndarray, length: int, lang: str, slots: int) -> np.ndarray:
    keys = hash_spans(words.data, words.starts[at], words.ends[at + length - 1], zlib.crc32(lang.encode()))
    return (keys & np.uint64(slots - 1)).astype(np.int64)


def _scan(marks: np.ndarray, step: int, shards: int, longest: int):
    """Counts, by slot, the phrases that are active in this step.

    `marks` holds the step from which a slot's phrases count as frequent. A phrase becomes active when all its parts are,
    and is counted for one full cycle of shards from then on; single words are active from the start.
    """
    packed = zlib.compress(marks.tobytes(), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(zlib.decompress(packed), np.uint8)
        total = np.zeros(len(since), np.uint8)
        for lang, words in _words_by_language(batches):
            frequent = np.zeros(len(words.starts), np.uint8)  # from when on the run that starts at a word is
            for length, at in runs(words, 0, len(words.starts), longest):
                active = frequent[at] if length == 1 else np.maximum(frequent[at], frequent[at + 1])
                at, active = at[active <= step], active[active <= step]
                slots = _slots(words, at, length, lang, len(since))
                found, counts = np.unique(slots[active.astype(int) > step - shards], return_counts=True)
                total[found] = np.minimum(total[found] + counts, 255)
                frequent = np.full(len(words.starts), _NEVER, np.uint8)
                frequent[at] = np.maximum(active, since[slots])
        for part, counts in enumerate(total.reshape(-1, min(_PART, len(total)))):
            places = np.flatnonzero(counts)
            if len(places):
                yield _counters(part, places.astype("<u2"), counts[places])

    return run


def _counters(part: int, places: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "places": [places.tobytes()], "counts": [counts.tobytes()]})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        part = total.setdefault(row["part"], np.zeros(_PART, np.uint8))
        places, counts = np.frombuffer(row["places"], "<u2"), np.frombuffer(row["counts"], np.uint8)
        part[places] = np.minimum(part[places].astype(int) + counts, 255)
    for part, counts in total.items():
        places = np.flatnonzero(counts)
        yield _counters(part, places.astype("<u2"), counts[places])


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of UTF-8 bytes as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    joined = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(joined))


def _added_up(tables: Iterator[pa.Table], most: int | None = None) -> Iterator[pa.Table]:
    """Add up the counts n of equal rows, in one table or, if that takes more than `most` bytes, in several."""
    held, fresh, known = [], 0, 0
    for table in chain(tables, [None]):
        if table is not None:
            held.append(table)
            fresh += table.nbytes
        if held and (table is None or fresh > max(_HELD, known)):
            keys = [name for name in held[0].column_names if name != "n"]
            total = pa.concat_tables(held).group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"])
            held, fresh, known = [total], 0, total.nbytes
            if table is None or (most and known > most):
                yield total
                held, known = [], 0


def _packed(counts: pa.Table) -> pa.RecordBatch:
    """One row for each part and language, with its phrases in order, as neighbours that begin alike compress well."""
    counts = counts.sort_by([("part", "ascending"), ("lang", "ascending"), ("phrase", "ascending")]).combine_chunks()
    part, lang, phrase = (counts[name].chunk(0) for name in ("part", "lang", "phrase"))
    code = lang.dictionary_encode().indices.to_numpy()
    changes = np.flatnonzero((np.diff(part.to_numpy()) != 0) | (np.diff(code) != 0)) + 1
    borders = np.concatenate([[0], changes, [len(part)]])
    lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(borders, pa.int32()), phrase), "\n")
    columns = {
        "part": part.take(pa.array(borders[:-1])),
        "lang": lang.take(pa.array(borders[:-1])),
        "phrases": pa.array([zlib.compress(x.as_buffer(), 1) for x in lines], pa.binary()),
        "counts": pa.array([zlib.compress(x.tobytes(), 1) for x in np.split(counts["n"].to_numpy(), changes)], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _unpacked(phrases: bytes, counts: bytes) -> pa.Table:
    lines = pc.split_pattern(pa.array([zlib.decompress(phrases)]).cast(pa.string()), "\n")
    return pa.table({"phrase": lines.flatten(), "n": np.frombuffer(zlib.decompress(counts), np.int64)})


def _frequent_phrases(counters: np.ndarray, least: int, longest: int):
    """Phrases whose slots hold `least` occurrences, with their own counts, packed by part; and the number of all words, as an empty phrase.

    Phrases that begin with the same word share a few parts: together they pack well, and no part gets all of a common word's.
    """
    packed = zlib.compress(np.packbits(counters >= least).tobytes(), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        full = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8)).astype(bool)
        for lang, words in _words_by_language(batches):
            part = np.ones(len(words.starts), bool)
            first = np.zeros(len(words.starts), np.uint64)  # the hash of the word that starts a run
            phrases, counts, parts = [pa.array([""])], [np.array([len(words.starts)])], [np.array([0])]
            for length, at in runs(words, 0, len(words.starts), longest):
                at = at[part[at] & part[at + min(length - 1, 1)]]
                keys = hash_spans(words.data, words.starts[at], words.ends[at + length - 1], zlib.crc32(lang.encode()))
                some = full[(keys & np.uint64(len(full) - 1)).astype(np.int64)]
                at, keys = at[some], keys[some]
                part = np.zeros(len(words.starts), bool)
                part[at] = True
                if length == 1:
                    first[at] = keys
                starts, ends = words.starts[at], words.ends[at + length - 1]
                numbers, spans = intern(words.data, starts, ends, keys)
                phrases.append(_texts(words.data, starts[spans], ends[spans]))
                counts.append(np.bincount(numbers, minlength=len(spans)))
                places = (first[at[spans]] >> np.uint64(40)) ^ (keys[spans] >> np.uint64(61))
                parts.append((places % np.uint64(_PARTS)).astype(np.int64))
            phrase = pa.concat_arrays(phrases)
            yield pa.table({"part": np.concatenate(parts), "lang": pa.repeat(lang, len(phrase)), "phrase": phrase, "n": np.concatenate(counts)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_packed, _added_up(count(batches), _HELD))

    return run


def _total(least: int):
    """Add up the packed phrases of each part and language, whose rows follow each other; keep those with `least` occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for (_, lang), same in groupby(rows, itemgetter("part", "lang")):
            for total in _added_up(_unpacked(row["phrases"], row["counts"]) for row in same):
                total = total.filter((pc.field("n") >= least) | (pc.field("phrase") == ""))
                words = pc.if_else(pc.equal(total["phrase"], ""), 0, pc.add(pc.count_substring(total["phrase"], " "), 1))
                columns = {"lang": pa.repeat(lang, len(total)), "phrase": total["phrase"], "words": words.cast(pa.int32()), "n": total["n"]}
                yield from pa.table(columns).to_batches()

    return run


def count_phrases(texts: DataFrame, longest: int = 3, least: int = 10, shards: int = 4, slots: int = SLOTS) -> DataFrame:
    """Phrases of up to `longest` words that occur `least` times or more, and each language's words: lang, phrase, words, n.

    `texts` has lang and text without nulls. It is dealt out in shards, which are scanned in turn, over and over. Phrases
    of different lengths are counted in the same scan: one joins in as soon as the phrases that it extends have reached
    the threshold, and stays for one full cycle, so that each shard counts once. These counts are kept by hash in a fixed
    number of slots (a power of two from 16,384 on, counting to 255, which `least` may not exceed), which can only make too many phrases look frequent; a last scan
    counts those that do by their words. The number of all words of a language stands in a row with words = 0.
    """
    spark = texts.sparkSession
    ship_to_executors(spark)
    folder = f"{ensure_checkpoint_dir(spark)}/phrases-{uuid.uuid4().hex}"
    dealt = texts.select("lang", "text", (F.monotonically_increasing_id() % shards).alias("shard"))
    dealt.write.partitionBy("shard").parquet(folder)
    stored = spark.read.schema("lang string, text string, shard int").parquet(folder)
    since, counters, step = np.full(slots, _NEVER, np.uint8), np.zeros(slots, np.uint8), 0
    while step < shards or (step < longest * shards and (since[since < _NEVER] > step - shards).any()):
        rows = stored.where(F.col("shard") == step % shards).select("lang", "text")
        fields = "part int, places binary, counts binary"
        counts = rows.mapInArrow(_scan(since, step, shards, longest), fields).repartition("part").mapInArrow(_add_up, fields)
        for row in counts.collect():  # no more than all counters, however long the texts
            places = row["part"] * _PART + np.frombuffer(row["places"], "<u2").astype(int)
            counters[places] = np.minimum(counters[places].astype(int) + np.frombuffer(row["counts"], np.uint8), 255)
        step += 1
        since[(counters >= least) & (since == _NEVER)] = step
    fields = "part long, lang string, phrases binary, counts binary"
    packed = stored.select("lang", "text").mapInArrow(_frequent_phrases(counters, least, longest), fields)
    parts = packed.repartition("part").sortWithinPartitions("part", "lang")
    return parts.mapInArrow(_total(least), "lang string, phrase string, words int, n long")


def _part(words: Column, first: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(
    documents: DataFrame,
    longest: int = 3,
    least: int = 10,
    covered_percent: int = 50,
    most: int = 2000,
    shards: int = 4,
    slots: int = SLOTS,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The `most` best phrases of two to `longest` words per language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased in A-Z and cut at punctuation and line ends; phrases don't cross a cut. A phrase that occurs
    a >= `least` times is cut in two where floor(1,000,000 a^2 / (l r)) is lowest, l and r being how often its two parts
    occur; that is its score. It is left out if a longer one that contains it occurs at least `covered_percent` as often.
    Equal scores go by a, then by the phrase's bytes. n counts all words of the language. A null language is `und`; null
    and empty texts have no phrases; repeated rows count each time; a table without words gives no rows.
    """
    texts = documents.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("string").alias("text")
    ).where("text <> ''")
    counts = count_phrases(texts, longest, least, shards, slots).checkpoint()
    totals = counts.where("words = 0").select("lang", "n")
    frequent = counts.where("words > 0")
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    left, right = _part(F.col("w"), F.lit(1), F.col("cut")), _part(F.col("w"), F.col("cut") + 1, F.col("words") - F.col("cut"))
    cuts = cuts.select("lang", "a", "cut", left.alias("l_phrase"), right.alias("r_phrase"))
    for side in ("l", "r"):
        part = frequent.select("lang", F.col("phrase").alias(f"{side}_phrase"), F.col("n").alias(side))
        cuts = cuts.join(part, ["lang", f"{side}_phrase"])
    cuts = cuts.withColumn("phrase", F.concat_ws(" ", "l_phrase", "r_phrase")).withColumn("score", F.expr(_SCORE))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inner = phrases.where("words > 2").select("lang", "a", "w", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("first"))
    inner = inner.select("lang", _part(F.col("w"), F.col("first"), F.col("length")).alias("phrase"), "a")
    covers = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covers, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    first = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return first.join(bounded_broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", F.col("best.score").alias("score")
    )
