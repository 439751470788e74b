"""Reshaping: wide to long, series transposition, text tables and grid cropping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countrylake.functions.text import whitespace_tokens


def melt_series(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str] | None = None,
    var_name: str = "date",
    value_name: str = "value",
) -> DataFrame:
    """Wide to long: one ``(ids, var_name, value_name)`` row per row and value column.

    Every column not in ``ids`` is a value column unless ``values`` names them.  NULL
    and NaN cells are kept, so the output has rows x value-columns rows.
    """
    value_cols = list(values) if values is not None else [c for c in df.columns if c not in ids]
    return df.unpivot(list(ids), value_cols, var_name, value_name)


def matrix_to_series(lines: DataFrame, dimensions: Mapping[str, Sequence[str]]) -> DataFrame:
    """Turn date-by-series matrix exports into one row per series, with its dimensions and dated values.

    ``lines`` has ``export_id``, ``dataset`` and ``cells``, in any order.  A line's first cell is either a date or the
    name of a dimension; the cell at one position after it belongs to one series.  ``dimensions`` maps output columns to
    the dimension names that fill them.  ``observations`` holds the (date, value) pairs by date, without empty cells.  A
    series that is exported twice gives two rows.
    """
    cells = lines.select(
        "export_id", "dataset", F.get("cells", F.lit(0)).alias("label"), F.posexplode("cells").alias("series_no", "cell")
    ).where("series_no > 0")
    date = F.when(F.col("label").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("label", "yyyy-MM-dd"))
    observed = F.when(date.isNotNull() & (F.trim("cell") != ""), F.struct(date.alias("date"), F.col("cell").cast("double").alias("value")))
    return cells.groupBy("export_id", "dataset", "series_no").agg(
        *[F.max(F.when(F.col("label").isin(list(names)) & (F.col("cell") != ""), F.col("cell"))).alias(c) for c, names in dimensions.items()],
        F.array_sort(F.collect_list(observed)).alias("observations"),
    )


def ranking_text_table(
    pages: DataFrame,
    skip_lines: int = 3,
    multi_word: bool = False,
    keep: Sequence[str] = ("file_name", "page_no"),
) -> DataFrame:
    """Split page text into numbered lines and keep ranking lines as four text fields.

    Lines are split at ``\\n`` and numbered from 0; the first ``skip_lines`` are
    headings.  A line of exactly four white-space tokens gives rank, country, score
    and change.  With ``multi_word`` a line of four or more tokens is kept and the
    middle tokens, joined by one space, are the country.
    """
    lines = pages.select(
        *[F.col(k) for k in keep],
        F.posexplode(F.split(F.col("text"), "\n")).alias("line_no", "line"),
    ).where(F.col("line_no") >= skip_lines)
    tok = lines.select(*[F.col(k) for k in keep], "line_no", whitespace_tokens("line").alias("t"))
    n = F.size("t")
    if multi_word:
        kept = tok.where(n >= 4)
        country = F.array_join(F.slice("t", 2, n - 3), " ")
    else:
        kept = tok.where(n == 4)
        country = F.get(F.col("t"), 1)
    return kept.select(
        *[F.col(k) for k in keep],
        F.col("line_no").cast("int").alias("line_no"),
        F.get(F.col("t"), 0).alias("rank"),
        country.alias("country"),
        F.get(F.col("t"), n - 2).alias("score"),
        F.get(F.col("t"), n - 1).alias("change"),
    )


def default_banner_rows(range_name: Column) -> Column:
    """Banner rows per sheet tab: three on acronym tabs, one elsewhere."""
    return F.when(range_name.startswith("Acronyms"), F.lit(3)).otherwise(F.lit(1))


def grid_crop(grid: DataFrame, banner_rows: int | Column | None = None, margin_columns: int = 1) -> DataFrame:
    """Skip banner rows and the leading margin cells of each spreadsheet grid row.

    ``banner_rows`` is a number, a Column computed per row (from ``range_name`` for
    instance), or by default three on acronym tabs and one elsewhere.  Cells keep
    their order, NULL padding and empty strings.
    """
    if banner_rows is None:
        banner = default_banner_rows(F.col("range_name"))
    elif isinstance(banner_rows, int):
        banner = F.lit(banner_rows)
    else:
        banner = banner_rows
    return grid.where(F.col("row_no") > banner).withColumn(
        "cells", F.filter("cells", lambda _x, i: i >= margin_columns)
    )
