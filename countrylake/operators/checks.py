"""Table checks run before a table is published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "check string, column string, value string, violations bigint"


class ConstraintViolation(Exception):
    """Raised when a table fails its key or required-column check."""


def key_constraint_check(
    df: DataFrame, key: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Report every violation of a unique, non-NULL key and of required columns.

    Rows: ``duplicate_key`` with the repeated key as text and its row count (one per
    repeated key, keys with a NULL part excluded); ``null_key`` or ``null_required``
    with the NULL count of each column that has NULLs.  An empty result passes.  The
    duplicate search is a partial aggregation on the key; the NULL counts are one
    global aggregation.
    """
    key = list(key)
    key_name = ",".join(key)
    complete = F.lit(bool(key))
    for k in key:
        complete = complete & F.col(k).isNotNull()
    key_text = F.concat_ws(",", *[F.col(k).cast("string") for k in key])
    dups = (
        df.where(complete)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("violations"))
        .where(F.col("violations") > 1)
        .select(
            F.lit("duplicate_key").alias("check"),
            F.lit(key_name).alias("column"),
            key_text.alias("value"),
            F.col("violations").cast("long"),
        )
    )
    checked = key + [c for c in required if c not in key]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in checked])
    nulls = counts.unpivot([], checked, "column", "violations").where(F.col("violations") > 0)
    nulls = nulls.select(
        F.when(F.col("column").isin(key), F.lit("null_key")).otherwise(F.lit("null_required")).alias("check"),
        "column",
        F.lit(None).cast("string").alias("value"),
        F.col("violations").cast("long"),
    )
    return dups.unionByName(nulls)


def assert_constraints(df: DataFrame, key: Sequence[str], required: Sequence[str] = (), name: str = "table") -> None:
    """Raise ``ConstraintViolation`` listing a few violations when the check fails."""
    report = key_constraint_check(df, key, required)
    bad = report.limit(20).collect()
    if bad:
        shown = "; ".join(f"{r['check']} {r['column']}={r['value']} x{r['violations']}" for r in bad)
        raise ConstraintViolation(f"{name} fails its constraints: {shown}")
