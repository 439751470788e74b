"""Catalog views and user SQL scripts."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from countrylake.sinks.tables import replace_table


def publish_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """Create or replace the persistent view ``name`` defined by a Spark SQL query.

    The view stores the query, not rows, so it always reads the current tables.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop a view if it exists."""
    spark.sql(f"DROP VIEW IF EXISTS {name}")


def sql_file_transform(
    spark: SparkSession,
    script: str,
    inputs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Apply a multi-statement Spark SQL script as one step; returns its last result.

    ``script`` is SQL text (statements ending in ``;``) or the path of a ``.sql``
    file.  ``inputs`` are registered as temporary views first.  The script runs as
    one compound ``BEGIN ... END`` block, so Spark itself splits the statements; the
    block is not transactional.
    """
    text = script
    if script.rstrip().endswith(".sql") and "\n" not in script.strip():
        with open(script, encoding="utf-8") as fh:
            text = fh.read()
    for view, df in (inputs or {}).items():
        df.createOrReplaceTempView(view)
    return spark.sql(f"BEGIN\n{text.strip()}\nEND")


def run_script(spark: SparkSession, path: str, namespace: str) -> dict[str, int]:
    """Run a SQL script file and publish the tables it leaves in ``namespace``; returns their row counts.

    The script works in a namespace of its own, made for this run and dropped after it, so its temporary tables leave
    nothing behind, and a rerun replaces what the last one published.  A failing statement ends the step with its error
    and publishes nothing.  Warehouse tables are read under their full names.
    """
    before, own = spark.catalog.currentDatabase(), f"script_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE NAMESPACE {own}")
    try:
        spark.catalog.setCurrentDatabase(own)
        sql_file_transform(spark, path)
        made = [t.name for t in spark.catalog.listTables(own) if not t.isTemporary]
        for name in made:
            replace_table(spark.table(f"{own}.{name}"), name, namespace)
    finally:
        spark.catalog.setCurrentDatabase(before)
        spark.sql(f"DROP NAMESPACE {own} CASCADE")
    return {name: spark.table(f"{namespace}.{name}").count() for name in made}
