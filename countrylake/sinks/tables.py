"""Catalog tables replaced as a whole, and the probe that a load succeeded.

A published table name is a catalog *view* over an immutable physical version
``<name>__v<stamp>``.  Replacing a table writes a new version under a name no
reader knows yet, checks it, and then swaps the view in one catalog operation.  So
readers see the old rows or the new rows, never a missing or half-written table; a
failed write or check leaves the previous version in place; and a frame that reads
the current version can safely be written as the next one.  Earlier versions are
kept, so a table can be rolled back by pointing the view at one of them;
``drop_old_versions`` frees those that the running process wrote itself.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countrylake.operators.checks import assert_constraints

VERSION_PROPERTY = "countrylake.version"
FINGERPRINT_PROPERTY = "countrylake.fingerprint"
PRIMARY_KEY_PROPERTY = "countrylake.primary_key"
READER_PROPERTY = "countrylake.reader."
FILES_SUFFIX = "__files"

# Versions that this process wrote, oldest first, by table.
_written: dict[str, list[str]] = defaultdict(list)


def sql_literal(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace if it is absent."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A property of a catalog table or view, or None when either is absent."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    for r in rows:
        if r["key"] == key:
            return r["value"]
    return None


def replace_table(
    df: DataFrame,
    name: str,
    namespace: str,
    key: Sequence[str] | None = None,
    required: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    fingerprint: str | None = None,
    properties: dict[str, str] | Callable[[str], dict[str, str]] | None = None,
    numbered: str | None = None,
) -> str:
    """Fully replace ``namespace.name`` with ``df``; returns the new physical version.

    The namespace is created if absent.  The new rows go to a fresh staging table,
    which is checked (readable; ``key`` unique and non-NULL; ``required`` columns
    non-NULL) and then swapped in.  On a failed check the staging table, made by
    this call, is dropped and the error is raised; the published table is untouched.
    A checked ``key`` is recorded as the table's primary key property.
    ``fingerprint`` and ``properties`` are stored on the published view;
    ``properties`` may be a function of the staging table's name, computed from the
    checked rows before the swap.  ``numbered`` names a column to add that holds 1..N, each
    once: a row's place in its file after the rows of the files before it.  Files never change,
    so a row keeps its id, and the rows are written only once.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    version = f"{name}__v{time.strftime('%Y%m%d%H%M%S')}_{uuid.uuid4().hex[:8]}"
    staging = f"{namespace}.{version}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(staging)
    try:
        written = spark.table(staging)
        if key or required:
            assert_constraints(written, key or (), required, name=f"{namespace}.{name}")
        written.limit(1).collect()
        rows = _numbered_rows(written, staging, numbered) if numbered else f"SELECT * FROM {staging}"
        extra = properties(staging) if callable(properties) else dict(properties or {})
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        spark.sql(f"DROP TABLE IF EXISTS {staging}{FILES_SUFFIX}")
        raise
    props = {VERSION_PROPERTY: version, **extra}
    if numbered:
        props[PRIMARY_KEY_PROPERTY] = numbered
    if key:
        props[PRIMARY_KEY_PROPERTY] = ",".join(key)
    if fingerprint:
        props[FINGERPRINT_PROPERTY] = fingerprint
    listed = ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in props.items())
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} TBLPROPERTIES ({listed}) AS {rows}")
    _written[f"{namespace}.{name}"].append(version)
    return staging


def _numbered_rows(written: DataFrame, staging: str, column: str) -> str:
    """SQL for a version's rows with dense ids; a small table keeps how many rows stand before each file."""
    files = written.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1))
    files.select("path", F.coalesce(before, F.lit(0)).alias("before")).write.format("parquet").saveAsTable(staging + FILES_SUFFIX)
    return f"""SELECT /*+ BROADCAST(f) */ t.*, f.before + t._metadata.row_index + 1 AS {column}
FROM {staging} t JOIN {staging}{FILES_SUFFIX} f ON t._metadata.file_path = f.path"""


@contextmanager
def reading(spark: SparkSession, table: str) -> Iterator[DataFrame]:
    """The current rows of a replaced table; their version isn't dropped while the block runs, whoever cleans up."""
    version = f"{table.rsplit('.', 1)[0]}.{table_property(spark, table, VERSION_PROPERTY)}"
    mark = f"{READER_PROPERTY}{uuid.uuid4().hex}"
    spark.sql(f"ALTER TABLE {version} SET TBLPROPERTIES ({sql_literal(mark)} = '{int(time.time())}')")
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"ALTER TABLE {version} UNSET TBLPROPERTIES IF EXISTS ({sql_literal(mark)})")


def stored_versions(spark: SparkSession, table: str) -> list[str]:
    """The versions of a table that the warehouse holds, oldest first."""
    namespace, name = table.rsplit(".", 1)
    found = spark.sql(f"SHOW TABLES IN {namespace} LIKE '{name}__v*'").collect()
    return sorted(r["tableName"] for r in found if not r["tableName"].endswith(FILES_SUFFIX))


def _being_read(spark: SparkSession, version: str, hours: float) -> bool:
    marks = [r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {version}").collect() if r["key"].startswith(READER_PROPERTY)]
    return any(time.time() - int(m) < 3600 * hours for m in marks)


def drop_old_versions(spark: SparkSession, table: str, keep: int = 1, reader_hours: float = 24) -> int:
    """Drop all but the newest ``keep`` versions of a table, the current one included; returns the bytes freed.

    Only versions that this process wrote are dropped; ``stored_versions`` lists those of earlier ones.  A version that
    a ``reading`` block holds stays, unless the block began over ``reader_hours`` ago, as a lost reader's would.
    """
    namespace, _ = table.rsplit(".", 1)
    current, freed = table_property(spark, table, VERSION_PROPERTY), 0
    versions = [v for v in stored_versions(spark, table) if v != current]
    for version in versions[: len(versions) - max(keep, 1) + 1]:
        full = f"{namespace}.{version}"
        if version not in _written[table] or _being_read(spark, full, reader_hours):
            continue
        for part in (full, full + FILES_SUFFIX):
            if spark.catalog.tableExists(part):
                freed += table_bytes(spark, part)
                spark.sql(f"DROP TABLE {part}")
        _written[table].remove(version)
    return freed


def table_bytes(spark: SparkSession, table: str) -> int:
    """The size of a stored table's files."""
    place = next(r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect() if r["col_name"] == "Location")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(place)
    return files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]


def load_probe(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """``(table_name, loaded)`` per table: whether it returns at least one row.

    A table that is missing or cannot be read counts as not loaded.  Each probe
    reads at most one row.
    """
    rows = []
    for t in tables:
        try:
            loaded = len(spark.table(t).limit(1).collect()) > 0
        except Exception:
            loaded = False
        rows.append((t.rsplit(".", 1)[-1], loaded))
    return spark.createDataFrame(rows, "table_name string, loaded boolean")


def row_counts(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """``(table_name, row_count)`` of catalog tables or views."""
    parts = [
        spark.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t.rsplit(".", 1)[-1]).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
