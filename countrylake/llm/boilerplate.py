"""Removal of lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_lines(
    documents: DataFrame, site_column: str = "source", text_column: str = "text", min_sites: int = 10
) -> DataFrame:
    """Hashes of the lines that stand on at least `min_sites` distinct sites, with the number of sites.

    A small HyperLogLog sketch per line merges over all partitions. Lines estimated well above the threshold are
    accepted, those near it are counted exactly. Blank lines and null sites don't count.
    """
    lines = documents.select(
        F.col(site_column).alias("site"), F.explode(F.split(F.col(text_column).cast("string"), "\n")).alias("line")
    ).where("site IS NOT NULL AND trim(line) <> ''").select("site", F.xxhash64("line").alias("line"))
    spread = (
        lines.groupBy("line")
        .agg(F.approx_count_distinct("site", 0.2).alias("sites"))
        .where(F.col("sites") >= 0.4 * min_sites)
        .checkpoint()
    )
    near = spread.where(F.col("sites") < 2 * min_sites).select("line")
    exact = lines.distinct().join(near, "line", "left_semi").groupBy("line").agg(F.count("*").alias("sites"))
    return spread.where(F.col("sites") >= 2 * min_sites).unionByName(exact.where(F.col("sites") >= min_sites))


def remove_shared_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    site_column: str = "source",
    text_column: str = "text",
    min_sites: int = 10,
) -> DataFrame:
    """The documents without the lines that many sites share, all columns kept, and `lines_removed` added or replaced.

    Null texts stay null, a text whose lines all go becomes empty. Blank lines stay where they are. Ids may be missing or
    repeat: a row finds its shared lines by a hash of id and text, and rows alike in both have the same ones.
    """
    shared = shared_lines(documents, site_column, text_column, min_sites).select("line").checkpoint()
    lines = F.split(F.col(text_column).cast("string"), "\n")
    hits = (
        documents.select(F.xxhash64(id_column, text_column).alias("key"), F.explode(F.transform(lines, lambda x: F.xxhash64(x))).alias("line"))
        .join(shared, "line")
        .groupBy("key")
        .agg(F.collect_set("line").alias("drop"))
    )
    names = [c for c in documents.columns if c != "lines_removed"]
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))  # keeps names from clashing
    lines = F.split(F.col(f"row.`{text_column}`").cast("string"), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("drop", F.xxhash64(x)))
    changed = F.col("drop").isNotNull()
    cleaned = F.when(changed, F.array_join(kept, "\n")).otherwise(F.col(f"row.`{text_column}`"))
    removed = F.when(changed, F.size(lines) - F.size(kept)).otherwise(0).cast("long")
    result = whole.join(hits, F.xxhash64(f"row.`{id_column}`", f"row.`{text_column}`") == F.col("key"), "left").select(
        "row", cleaned.alias("cleaned"), removed.alias("removed")
    )
    return result.select(
        *[F.col("cleaned" if c == text_column else f"row.`{c}`").alias(c) for c in names], F.col("removed").alias("lines_removed")
    )
