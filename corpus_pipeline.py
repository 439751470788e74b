"""From raw documents to packed training sequences, stage by stage.

Each stage is written as Parquet and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countrylake.llm.boilerplate import remove_shared_lines
from countrylake.llm.jaccard import jaccard_components
from countrylake.llm.mixing import mix_sources
from countrylake.llm.packing import default_vocabulary, pack_documents
from countrylake.llm.quality import THRESHOLD, fit_quality_model, score_quality
from countrylake.session import ensure_checkpoint_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model, score="_score").where(F.col("_score") >= THRESHOLD).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that stand in at least ten sources; n_chars follows the text."""
    return remove_shared_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, only the document with the smallest id stays.

    Ids may be missing or repeat, so rows go by their place in the files that `docs` is read from.
    """
    rows = docs.withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    groups = jaccard_components(rows, id_column="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    Ids may be missing or repeat, so rows go by id and text; no two with words are alike in both after near duplicates went.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    mixed = mix_sources(rows, id_column="_row").where("copies <> 1")
    copies = mixed.select(F.col("doc_id").alias("_row"), F.col("copies").alias("_copies")).checkpoint()
    repeated = F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1))))
    return rows.join(copies, "_row", "left").withColumn("_copy", repeated).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces in sequences of 1,024 tokens."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; the stages' tables lie below the shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
