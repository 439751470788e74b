"""Keyed "latest wins" tables fed by the micro-batches of a stream.

A micro-batch is reduced to its newest row per key and appended to a log; the table is a
view that takes the newest row per key of the log.  A batch therefore costs what its own
rows cost, however much is stored.  Taking the newest row is idempotent, so a batch that
Spark replays after a restart (its offsets were logged but its commit was not) changes
nothing: no loss, no double rows.  ``compact`` rewrites the log to the rows that count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countrylake.operators.records import top_per_key
from countrylake.sinks.tables import VERSION_PROPERTY, replace_table, table_property
from countrylake.sinks.views import publish_view

LOG_SUFFIX = "_log"


def upsert_latest(
    batch: DataFrame, namespace: str, table: str, keys: Sequence[str], newest: Sequence[str], hidden: Sequence[str] = ()
) -> None:
    """Add ``batch`` to ``namespace.table``, which shows the greatest row by ``newest`` per key.

    ``newest`` holds SQL expressions over the batch's columns; ``hidden`` columns stay in the log only.
    """
    spark = batch.sparkSession
    log = f"{namespace}.{table}{LOG_SUFFIX}"
    rows = top_per_key(batch, keys, [F.expr(e) for e in newest])
    version = table_property(spark, log, VERSION_PROPERTY)
    if version is None:
        replace_table(rows, table + LOG_SUFFIX, namespace)
    else:
        stored = f"{namespace}.{version}"
        rows.select(*[F.col(f"`{c}`") for c in spark.table(stored).columns]).write.insertInto(stored)
    if not spark.catalog.tableExists(f"{namespace}.{table}"):
        publish_view(spark, f"{namespace}.{table}", _newest_sql(log, batch.columns, keys, newest, hidden))


def _newest_sql(log: str, columns: Sequence[str], keys: Sequence[str], newest: Sequence[str], hidden: Sequence[str]) -> str:
    by = ", ".join(f"`{k}`" for k in keys)
    order = ", ".join(f"{e} AS _o{i}" for i, e in enumerate(newest))
    rest = ", ".join(f"`{c}`" for c in columns if c not in keys)
    shown = ", ".join(f"`{c}`" if c in keys else f"top.`{c}`" for c in columns if c not in hidden)
    return f"SELECT {shown} FROM (SELECT {by}, max(struct({order}, {rest})) AS top FROM {log} GROUP BY {by}) latest"


def compact(spark: SparkSession, namespace: str, table: str, keys: Sequence[str], newest: Sequence[str]) -> None:
    """Rewrite a table's log to its newest rows; run it while no stream writes the table."""
    log = table + LOG_SUFFIX
    rows = top_per_key(spark.table(f"{namespace}.{log}"), keys, [F.expr(e) for e in newest])
    replace_table(rows, log, namespace)


def stream_name(location: str) -> str:
    """A short stable name for what lies at ``location``."""
    return hashlib.sha1(location.encode()).hexdigest()[:16]
