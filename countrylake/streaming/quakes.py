"""Streaming ingestion of the seismic feed into a table of each event's newest report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countrylake.functions.dates import normalize_timestamp
from countrylake.sinks.tables import ensure_namespace
from countrylake.streaming.upsert import upsert_latest

KEY, NEWEST = ["event_code"], ["try_cast(updated AS TIMESTAMP)", "seq"]


def prepare_reports(reports: DataFrame) -> DataFrame:
    """Reports as stored: every column, ``datetime`` as UTC wall-clock time."""
    return reports.select(
        *[normalize_timestamp("datetime").alias(c) if c == "datetime" else F.col(c) for c in reports.columns]
    )


def quake_stream_ingest(
    reports: DataFrame,
    namespace: str,
    table: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting a stream of seismic reports into ``namespace.table``.

    Each micro-batch is upserted by ``event_code``: a report replaces the stored one
    only when its ``updated`` instant is later (ties: greater ``seq``), so a late,
    older report never wins, whatever the batching.  ``<table>`` is a view
    without ``seq`` over the appended reports, so a batch costs the same however much is stored.
    Progress is kept in ``checkpoint_location`` (a shared folder), so a restarted
    query resumes where it stopped.
    """
    spark = reports.sparkSession
    ensure_namespace(spark, namespace)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(prepare_reports(batch), namespace, table, KEY, NEWEST, hidden=["seq"])
        spark.catalog.refreshTable(f"{namespace}.{table}")  # a batch runs in a session of its own

    writer = reports.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
