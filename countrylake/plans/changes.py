"""What a refresh changed: the rows that one version of a table has and another lacks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countrylake.plans.published import Layout
from countrylake.plans.refresh import DATASET_TABLES, namespace_of
from countrylake.sinks.tables import VERSION_PROPERTY, replace_table, table_property

DERIVED_COLUMNS = ("country_code", "id")


def changed_rows(before: DataFrame, after: DataFrame, ignored: Sequence[str] = DERIVED_COLUMNS) -> DataFrame:
    """Rows without an equal partner in the other version, with ``change``: ``added`` or ``removed``.

    Equal rows pair off one to one, copies included; NULL equals NULL and NaN equals NaN.  A column that only ``after``
    has counts as NULL before.  Two 64-bit hashes stand for a row while copies are counted.  Both versions are dealt out by
    them and meet in one grouping, so neither is ever broadcast, however much changed.
    """
    names = [c for c in after.columns if c not in ignored]

    def keyed(rows: DataFrame, sign: int) -> DataFrame:
        cells = [F.col(f"`{c}`") if c in rows.columns else F.lit(None).cast(after.schema[c].dataType) for c in names]
        marked = [x for cell in cells for x in (cell, cell.isNull())]  # a hash passes over NULLs
        key = F.struct(F.xxhash64(*marked), F.xxhash64(F.lit(1), *marked))
        row = F.struct(*[c.alias(n) for c, n in zip(cells, names, strict=True)])
        return rows.select(key.alias("_key"), row.alias("_row"), F.lit(sign).alias("_n"))

    both = keyed(after, 1).unionAll(keyed(before, -1))
    uneven = both.groupBy("_key").agg(F.first("_row").alias("_row"), F.sum("_n").alias("_n")).where("_n <> 0")
    copies = F.explode(F.array_repeat(F.lit(0), F.abs("_n").cast("int")))
    change = F.when(F.col("_n") > 0, "added").otherwise("removed")
    return uneven.select("_row.*", change.alias("change"), copies.alias("_copy")).drop("_copy")


def table_versions(spark: SparkSession, layout: Layout = Layout()) -> dict[str, str | None]:
    """The current version of each dataset table; None where there is none."""
    return {t: table_property(spark, f"{namespace_of(t, layout)}.{t}", VERSION_PROPERTY) for t in DATASET_TABLES}


def record_changes(spark: SparkSession, earlier: Mapping[str, str | None], layout: Layout = Layout()) -> DataFrame:
    """Compare each dataset table with an ``earlier`` version of it (see ``table_versions``) and keep what changed.

    The added and removed rows go to a table named ``<table>_changes``.  Returns ``(table_name, rows_before, rows_after,
    added, removed)``; a table without an earlier version is left out.
    """
    out = []
    for table, version in earlier.items():
        namespace = namespace_of(table, layout)
        if version is None:
            continue
        before, after = spark.table(f"{namespace}.{version}"), spark.table(f"{namespace}.{table}")
        replace_table(changed_rows(before, after), f"{table}_changes", namespace)
        counts = {r["change"]: r["count"] for r in spark.table(f"{namespace}.{table}_changes").groupBy("change").count().collect()}
        out.append((table, before.count(), after.count(), counts.get("added", 0), counts.get("removed", 0)))
    return spark.createDataFrame(out, "table_name string, rows_before bigint, rows_after bigint, added bigint, removed bigint")
