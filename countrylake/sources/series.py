"""Landed wide series exports: dimension columns plus one column per period."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_DIMENSIONS = ("dataset", "country", "variable", "measure", "frequency")
# A period column is named d<yyyy>_<MM>_<dd>, the date its values belong to.
PERIOD_COLUMN = re.compile(r"^d([0-9]{4})_([0-9]{2})_([0-9]{2})$")


class MissingDimension(ValueError):
    """Raised when an export lacks a named dimension column."""


def period_columns(df: DataFrame) -> list[str]:
    """The export's period columns, in table order."""
    return [c for c in df.columns if PERIOD_COLUMN.match(c)]


def period_date(name: Column | str) -> Column:
    """The date named by a period column name such as ``d2000_01_01``."""
    c = F.col(name) if isinstance(name, str) else name
    return F.to_date(F.substring(c, 2, 10), "yyyy_MM_dd")


def wide_series_scan(df: DataFrame, dimensions: Sequence[str] = DEFAULT_DIMENSIONS) -> DataFrame:
    """Check an export's dimension columns and keep them with the period columns.

    Fails naming the first absent dimension.  Columns that are neither (such as
    ``unit``) are dropped; rows and cells are unchanged.
    """
    for d in dimensions:
        if d not in df.columns:
            raise MissingDimension(f"dimension column {d!r} is missing from the export")
    return df.select(*dimensions, *period_columns(df))
