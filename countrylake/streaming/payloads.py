"""Streaming flattening of indicator payloads as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countrylake.plans.datasets import indicator_year
from countrylake.sinks.tables import ensure_namespace
from countrylake.sources.indicators import empty_answers, named_observations
from countrylake.streaming.upsert import upsert_latest

QUARANTINE_SUFFIX = "_quarantine"
KEY, NEWEST = ["indicator_id", "page"], ["fetched_at", "fetch_id"]


def parsed_pages(payloads: DataFrame) -> DataFrame:
    """Pages as stored: what identifies a fetch, and its observations in place of the payload."""
    return payloads.select(*KEY, *NEWEST, named_observations(F.col("payload")).alias("found"))


def flatten_latest_pages(pages: DataFrame) -> DataFrame:
    """Observation rows of each page's stored latest fetch."""
    obs = pages.select("indicator_id", "page", F.inline("found"))
    return obs.select("indicator_id", "page", "metric", "country", indicator_year("date").alias("year"), "value")


def payload_stream_flatten(
    payloads: DataFrame,
    namespace: str,
    table: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start flattening a stream of landed payloads into ``namespace.table``.

    Each payload is parsed once, when it arrives.  ``<table>`` shows the observations of each
    ``(indicator_id, page)``'s latest fetch (greatest ``fetched_at``, then ``fetch_id``), so a re-fetched page
    replaces the earlier one; ``payload_observations`` gives them as rows.  Payloads with an error status
    or no observations are also kept in ``<table>_quarantine`` with the reason.
    Progress is kept in ``checkpoint_location``; replayed batches change nothing.
    """
    spark = payloads.sparkSession
    ensure_namespace(spark, namespace)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(parsed_pages(batch), namespace, table, KEY, NEWEST)
        upsert_latest(empty_answers(batch), namespace, table + QUARANTINE_SUFFIX, ["fetch_id"], ["fetched_at"])
        for name in (table, table + QUARANTINE_SUFFIX):  # a batch runs in a session of its own
            spark.catalog.refreshTable(f"{namespace}.{name}")

    writer = payloads.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def payload_observations(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """The observation rows of the pages a payload stream has stored so far."""
    return flatten_latest_pages(spark.table(f"{namespace}.{table}"))
