"""Row filters: literal allow-lists and missing-value rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countrylake.functions.numbers import nan_to_null, round_half_away


def allowlist_filter(df: DataFrame, allowed: Mapping[str, Iterable[str]]) -> DataFrame:
    """Keep rows whose every named column equals one of its listed values.

    Matching is exact (case, spaces and accents count) and NULL never matches.  The
    ``isin`` predicates reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for column, values in allowed.items():
        cond = cond & F.col(column).isin(list(values))
    return df.where(cond)


def drop_missing_values(df: DataFrame, column: str = "value") -> DataFrame:
    """Drop rows whose value is NULL or NaN; zeros stay."""
    v = F.col(column)
    return df.where(v.isNotNull() & ~F.isnan(v))


def drop_null_or_zero(df: DataFrame, column: str = "value", scale: int = 2) -> DataFrame:
    """Round the value exactly, then drop rows that are NULL, NaN or zero after rounding.

    So with two places 0.004 is dropped and 0.005 is kept as 0.01.
    """
    rounded = round_half_away(nan_to_null(F.col(column)), scale)
    return df.withColumn(column, rounded).where(F.col(column).isNotNull() & (F.col(column) != 0))
