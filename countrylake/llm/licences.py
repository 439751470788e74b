"""License notices found by diagonal voting of word grams against templates."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all but digits, a-z and what lies beyond ASCII
GRAM = 3

#: Phrases that count at every place where they stand word for word.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

_GNU = {"gpl": "gnu general", "lgpl": "gnu lesser general", "agpl": "gnu affero general"}
_GNU_VERSIONS = [("gpl", "2"), ("gpl", "3"), ("lgpl", "2 1"), ("lgpl", "3"), ("agpl", "3")]


def _gnu_notices() -> list[tuple[str, str]]:
    """Notices of each license and version, and of each license without one."""
    found = [(name, f"this work is licensed under the [{words}] public license") for name, words in _GNU.items()]
    for name, version in _GNU_VERSIONS:
        label, opening = f"{name}-{version.replace(' ', '.')}", f"this work is licensed under the [{_GNU[name]}] public license"
        found += [(label, f"{opening} {tail}") for tail in (f"[version {version}]", f"[v{version}]", f"{name} [version {version}]")]
        found.append(
            (label, f"[{_GNU[name]}] public license as published by the free software foundation either [version {version}] of the license")
        )
    return found


def _creative_commons_notices() -> list[tuple[str, str]]:
    """Notices of the six licenses in their usual spellings, by name and by abbreviation."""
    found = []
    for version, region in (("4", "international"), ("3", "unported")):
        for nc in ("", "noncommercial ", "non commercial "):
            for more in ("", "sharealike ", "share alike ", "noderivatives ", "noderivs "):
                code = "by" + (" nc" if nc else "") + {"": "", "s": " sa", "n": " nd"}[more[:1]]
                label = "cc-" + code.replace(" ", "-")
                found.append((label, f"licensed under a creative [commons attribution {nc}{more}{version}] 0 {region} license"))
                found.append((label, f"licensed under [cc {code} {version}] 0"))
    return list(dict.fromkeys(found))


#: Notices that count when most of their word grams stand near one diagonal, the bracketed words among them.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to [deal in] the software without restriction"),
    ("ncsa", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files the software to [deal with] the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    *_gnu_notices(),
    *_creative_commons_notices(),
]


def license_words(text: Column) -> Column:
    """Words of digits, letters and signs beyond ASCII, A-Z in lower case; null text has none."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, _BREAK), "")


def _deciding(notice: str) -> tuple[str, list[list[int]], int | None]:
    """The notice without brackets, the slots of which each needs a hit, and the first bracketed word's place.

    Of the grams that hold a short bracketed run one is enough; of a run longer than a gram all inside it are needed.
    """
    words, needs, first = notice.split(), [], None
    last_slot = len(words) - GRAM
    for start in (i for i, w in enumerate(words) if w.startswith("[")):
        end = next(i for i in range(start, len(words)) if words[i].endswith("]"))
        first = start if first is None else first
        if end - start >= GRAM:
            needs += [[i] for i in range(start, end - GRAM + 2)]
        else:
            needs.append(list(range(max(0, end - GRAM + 1), min(start, last_slot) + 1)))
    return notice.replace("[", "").replace("]", ""), needs, first


def _template_grams(documents: DataFrame, phrases: dict[str, str], notices: list[tuple[str, str]]) -> DataFrame:
    rows = [
        (i, label, *_deciding(text), i < len(phrases)) for i, (label, text) in enumerate([*phrases.items(), *notices])
    ]
    templates = documents.sparkSession.createDataFrame(
        rows, "template int, label string, text string, needs array<array<int>>, mark int, exact boolean"
    )
    words = F.split("text", " ")
    met = F.filter(F.sequence(F.lit(0), F.size("needs")), lambda i: F.array_contains(F.get("needs", i), F.col("slot")))
    return templates.select(
        "template", "label", "exact", "mark", "needs", (F.size(words) - GRAM + 1).alias("grams"),
        F.posexplode(_grams(words)).alias("slot", "gram"),
    ).select("template", "label", "exact", "mark", F.size("needs").alias("needed"), "grams", "slot", "gram", met.alias("met"))


def _grams(words: Column) -> Column:
    """Hashes of all runs of three words; the lambda binds the word list, so it is built once per text."""

    def runs(w: Column) -> Column:
        starts = F.when(F.size(w) >= GRAM, F.sequence(F.lit(0), F.size(w) - GRAM)).otherwise(F.array())
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(GRAM)]))

    return F.get(F.transform(F.array(words), runs), 0)


def license_scan(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: dict[str, str] | None = None,
    notices: list[tuple[str, str]] | None = None,
    coverage: float = 0.7,
    drift: int = 3,
) -> DataFrame:
    """License spans of each document, found through the diagonals on which its word grams meet the templates'.

    Every run of three words is joined to the template positions that hold it. A hit votes for the diagonal (place in
    the text less place in the template); neighbouring diagonals up to `drift` words apart merge, so an inserted or
    dropped word does not break a notice. A span stands when it holds at least `coverage` of its template's grams, for
    a phrase all of them on one diagonal. Words in brackets tell a notice from its relatives (a version, 'lesser',
    'noncommercial'): without them as they stand, side by side, there is no span. Where 'gpl-3' stands, the same words
    don't count as 'gpl' too. Templates have at least three words of a-z and digits.

    Returns one row per span: doc_id, label, exact, first_word, votes, score. Null text has none.
    """
    templates = _template_grams(documents, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    hits = (
        documents.select(F.col(id_column).alias("doc_id"), F.posexplode(_grams(license_words(F.col(text_column)))))
        .withColumnsRenamed({"pos": "place", "col": "gram"})
        .join(F.broadcast(templates), "gram")  # a fixed list of notices
    )
    template = ["doc_id", "template", "label", "exact", "mark", "needed", "grams"]
    votes = (
        hits.withColumn("diagonal", F.col("place") - F.col("slot"))
        .groupBy(*template, "diagonal")
        .agg(F.size(F.collect_set("slot")).alias("votes"), F.array_distinct(F.flatten(F.collect_set("met"))).alias("met"))
    )
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > drift)
    spans = (
        votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(along))
        .groupBy(*template, "span")
        .agg(
            F.min("diagonal").alias("first_word"),
            F.sum("votes").alias("votes"),
            F.size(F.array_distinct(F.flatten(F.collect_set(F.array_sort("met"))))).alias("met"),
            F.min(F.when(F.array_contains("met", 0), F.col("diagonal") + F.col("mark"))).alias("decided_at"),
        )
    )
    score = F.least(F.col("votes") / F.col("grams"), F.lit(1.0))
    standing = spans.withColumn("score", score).where(
        F.when(F.col("exact"), F.col("score") == 1).otherwise((F.col("score") >= coverage) & (F.col("met") == F.col("needed")))
    )
    rivals = F.collect_set("label").over(Window.partitionBy("doc_id", "decided_at"))
    closer = F.exists("rivals", lambda other: other.startswith(F.concat("label", F.lit("-"))))
    return (
        standing.withColumn("rivals", rivals)
        .where(F.col("decided_at").isNull() | ~closer)
        .select("doc_id", "label", "exact", F.col("first_word").cast("long").alias("first_word"), "votes", "score")
    )


def license_report(documents: DataFrame) -> DataFrame:
    """One row per document: its words, the places of the exact phrases, and the labels of all spans found.

    Returns doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score (the best span's coverage, else
    0). Labels are distinct, sorted and comma-joined. Rows may repeat an id or have none; each has its own text's spans.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    found = (
        license_scan(documents.select(row.alias("row"), "text"), id_column="row")
        .withColumnRenamed("doc_id", "row")
        .groupBy("row")
        .agg(
            F.count_if("exact").alias("n_base"),
            F.min(F.when(F.col("exact"), F.col("first_word"))).alias("first_word"),
            F.max(F.when(F.col("exact"), F.col("first_word"))).alias("last_word"),
            _joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
            _joined(F.col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    counted = documents.select("doc_id", row.alias("row"), F.size(license_words(F.col("text"))).cast("long").alias("n_words"))
    nothing = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return counted.join(found, "row", "left").drop("row").fillna(nothing)


def _joined(label: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(label)), ",")
