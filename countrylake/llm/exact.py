"""Exact deduplication by content-defined chunk recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countrylake.session import ensure_checkpoint_dir

#: A chunk ends after a word's end in one of six letters, from 1,000 characters on, and at 8,000 at the latest.
CHUNK = r"(?s).{1000,8000}?[aehort]\s|.{1,8000}"


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of identical texts, of which the row with the largest id stays.

    Texts are cut where their own content says so. Each distinct chunk gets a short identifier that is verified
    against the chunk's SHA-256: should two chunks share a short hash, their identifiers differ by rank. Documents
    are equal when their ordered identifier lists are; no text is moved, only digests and lists.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256. Null text counts as empty. One row of
    each group is kept, even where rows repeat an id or have none; a group whose ids are all null has a null keep_id.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    recipes = documents.select(
        F.col(id_column).alias("doc_id"),
        F.sha2(text.cast("binary"), 256).alias("text_sha256"),
        F.transform(
            F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)),
            lambda c: F.struct(F.xxhash64(c).alias("short"), F.unhex(F.sha2(c.cast("binary"), 256)).alias("digest")),
        ).alias("chunks"),
    ).checkpoint().withColumn("row", F.monotonically_increasing_id())
    clashes = (
        recipes.select(F.inline("chunks"))
        .groupBy("short")
        .agg(F.min("digest").alias("first"), F.max("digest").alias("last"))
        .where("first <> last")
        .select("short", F.lit(True).alias("clashes"))
    )
    identified = (
        recipes.select("text_sha256", F.posexplode("chunks").alias("at", "chunk"))
        .select("text_sha256", "at", "chunk.*")
        .join(clashes, "short", "left_semi")
        .groupBy("text_sha256")
        .agg(F.array_sort(F.collect_set(F.struct("at", "digest"))).alias("verified"))
    )
    listed = recipes.select("doc_id", "row", "text_sha256", F.col("chunks.short").alias("recipe")).join(
        identified, "text_sha256", "left"
    )
    listed = listed.select(
        "doc_id", "row", "text_sha256", F.struct("recipe", F.coalesce("verified", F.array()).alias("verified")).alias("recipe")
    )
    groups = (
        listed.groupBy("recipe")
        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .checkpoint()
    )
    return listed.join(groups, "recipe", "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
