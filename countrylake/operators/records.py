"""Per-key record selection, latest periods, dense keys and ordering.

Top-1 per key is written as an aggregation of ``max(struct(order..., row...))``
rather than a ``row_number`` window: the aggregation combines map-side, so a key
holding a third of the rows is reduced in every task before the shuffle instead of
landing whole in one window partition.  Ties on the order columns fall to the rest
of the row, so the choice is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countrylake.operators.joins import bounded_broadcast
from countrylake.session import ensure_checkpoint_dir

# monotonically_increasing_id keeps the partition index above bit 33.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the row that is greatest by ``order`` (then by the row).

    NULL key values group together.  In each order column NULL ranks below every
    value and NaN above every number, so "greatest value" lets NULL lose.  Columns
    keep their names, types and order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(f"`{c}`") for c in rest])
    top = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.max(packed).alias("_top"))
    return top.select(*[F.col(f"`{c}`") if c in keys else F.col("_top").getField(c).alias(c) for c in df.columns])


def distinct_on_key(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """One row per key: the row with the greatest ``value``; NULL loses to any number."""
    return top_per_key(df, keys, [F.col(value)])


def latest_record_per_key(df: DataFrame, keys: Sequence[str], newest: Sequence[Column]) -> DataFrame:
    """One row per key: the newest by ``newest`` (for example instant, then sequence)."""
    return top_per_key(df, keys, newest)


def latest_period_per_group(
    df: DataFrame, group: str = "metric", period: str = "year", out: str = "latest_year"
) -> DataFrame:
    """The greatest period per group; NULL periods are ignored."""
    return df.groupBy(group).agg(F.max(period).alias(out))


def join_latest_period(
    df: DataFrame,
    latest: DataFrame,
    group: str = "metric",
    period: str = "year",
    latest_column: str = "latest_year",
    max_groups: int | None = None,
) -> DataFrame:
    """Keep every row whose period equals its group's latest period.

    ``latest`` has one row per group, so it is broadcast: directly when the caller
    knows the number of groups is at most ``max_groups`` (an allow-list of groups, for
    instance), else after counting it.  Rows with a NULL period never match.
    """
    small = latest.select(F.col(group).alias("_g"), F.col(latest_column).alias("_p"))
    small = F.broadcast(small) if max_groups is not None else bounded_broadcast(small)
    joined = df.join(small, (df[group] == small["_g"]) & (df[period] == small["_p"]), "inner")
    return joined.select(*[df[c] for c in df.columns])


def surrogate_key(
    df: DataFrame,
    order_by: Sequence[Column | str] | None = None,
    id_column: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_column`` holding exactly 1..N, each once, whatever the partitioning.

    With ``order_by`` the ids follow that order: the rows are range-partitioned and
    sorted within partitions.  The staged rows are checkpointed to the reliable
    checkpoint folder so that the per-partition counts and the final numbering see
    the very same partitions, even after a lost executor; then each row's id is its
    partition's offset (a broadcast table with one row per partition) plus its
    position in the partition.  No step puts all rows in one task.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    staged = df
    if order_by:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        staged = staged.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    staged = staged.checkpoint(eager=True)
    positioned = staged.withColumn("_mid", F.monotonically_increasing_id())
    counts = positioned.groupBy(F.shiftright("_mid", _PARTITION_SHIFT).alias("_pid")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = positioned.join(
        F.broadcast(offsets), F.shiftright(positioned["_mid"], _PARTITION_SHIFT) == offsets["_pid"]
    )
    ident = (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("long")
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns], ident.alias(id_column))


def multi_key_sort(df: DataFrame, ascending: Sequence[str], descending: Sequence[str] = ()) -> DataFrame:
    """Order by ``ascending`` keys with NULLs last, then ``descending`` keys NULLs first.

    This is the ordering of ``ORDER BY k1, ..., d DESC`` in PostgreSQL, which is the
    reverse of Spark's default NULL placement.
    """
    return df.orderBy(
        *[F.asc_nulls_last(c) for c in ascending], *[F.desc_nulls_first(c) for c in descending]
    )
