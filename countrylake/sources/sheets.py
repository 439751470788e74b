"""Landed spreadsheet ranges: ragged ``values`` grids to numbered, padded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_SCHEMA = "struct<values:array<array<string>>>"


def sheet_grid_scan(payloads: DataFrame) -> DataFrame:
    """One row per grid row of each range payload: ``fetch_id, range_name, row_no, cells``.

    Rows are numbered from 1 in array order, empty rows included.  ``cells`` has
    exactly the width of the payload's longest row, padded with NULL; empty strings
    stay.  A payload without ``values``, or with an empty one, gives no rows.  The
    width is computed per payload inside the row, so no shuffle is needed.
    """
    grid = payloads.select(
        "fetch_id", "range_name", F.from_json("payload", RANGE_SCHEMA).getField("values").alias("v")
    )
    sized = grid.withColumn("n", F.array_max(F.transform("v", lambda r: F.coalesce(F.size(r), F.lit(0)))))
    rows = sized.select("fetch_id", "range_name", "n", F.posexplode("v").alias("pos", "row"))
    return rows.select(
        "fetch_id",
        "range_name",
        (F.col("pos") + 1).cast("int").alias("row_no"),
        F.transform(F.array_repeat(F.lit(0), F.col("n")), lambda _x, i: F.get(F.col("row"), i)).alias("cells"),
    )
