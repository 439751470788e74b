"""Bounded training samples that any number of partitions can give."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, column: str, most: int) -> list[Row]:
    """The distinct rows that hold one of the `most` values of `column` with the smallest hashes.

    Only hashes are compared across partitions, so what reaches the driver doesn't grow with the table.
    """
    rank = F.xxhash64(column)
    last = rows.select(rank.alias("rank")).distinct().orderBy("rank").limit(most).agg(F.max("rank")).first()[0]
    return [] if last is None else rows.where(rank <= last).distinct().orderBy(*rows.columns).collect()
