"""Corpus jobs over a folder of raw Parquet tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countrylake.llm.boilerplate import remove_shared_lines
from countrylake.llm.bpe import Vocabulary, encode_documents, multilingual_vocabulary
from countrylake.llm.collocations import collocations
from countrylake.llm.exact import exact_duplicates
from countrylake.llm.importance import resample
from countrylake.llm.jaccard import jaccard_components
from countrylake.llm.language import fit_language_model, fold, identify_language
from countrylake.llm.licences import license_report
from countrylake.llm.mixing import mix_sources
from countrylake.llm.packing import default_vocabulary, pack_documents
from countrylake.llm.quality import THRESHOLD, fit_quality_model, score_quality
from countrylake.llm.vectors import near_duplicate_vectors
from countrylake.session import read_table


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by at least 85 % Jaccard similarity of their four-word shingles."""
    return jaccard_components(read_table(spark, folder, "documents"), words=4, percent=85)


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all documents with the same text stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_report(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150 % of all words takes, sources weighing 5, 2, 1 in turn."""
    return mix_sources(read_table(spark, folder, "documents"))


def without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that stand in at least ten sources."""
    return remove_shared_lines(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)))
    model = fit_language_model(documents.where(~F.col("held_out")))
    return identify_language(documents.select("doc_id", "held_out", "text"), model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of a quarter of the documents are held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit_quality_model(documents, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(documents.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of embeddings of one label whose cosine similarity is at least 0.98."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def resembling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of 5 % of the documents whose word n-grams are distributed as in the benchmark texts."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes that they decode to."""
    encoded = encode_documents(read_table(spark, folder, "documents"), Vocabulary.read(multilingual_vocabulary()))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of two or three words in each language."""
    return collocations(read_table(spark, folder, "documents"))
