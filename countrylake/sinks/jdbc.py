"""Export to a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

DEFAULT_BATCH_ROWS = 50_000


def jdbc_sink(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    writers: int | None = None,
) -> None:
    """Replace ``table`` in the database at ``url`` with ``df``.

    The target is dropped and recreated (``overwrite`` without truncation) and rows
    are inserted in batches of at most ``batch_rows``.  ``writers`` caps the number
    of concurrent connections by coalescing the partitions first.
    """
    out = df.coalesce(writers) if writers else df
    (
        out.write.mode("overwrite")
        .option("truncate", "false")
        .option("batchsize", str(batch_rows))
        .jdbc(url, table, properties=dict(properties or {}))
    )
