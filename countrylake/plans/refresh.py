"""The whole-warehouse refresh: every table, code, key and view from the raw inputs.

Each table is computed as one lazy plan (dataset -> codes), written once with
``replace_table`` (staging, checks, dense ids, atomic swap), counted while it is written, and
fingerprinted with its inputs' files and schemas and the package's own source.  A rerun,
in this process or another, skips tables whose published version already carries the
same fingerprint, so after a stop only unfinished tables are rebuilt, and two runs
over the same inputs publish the same rows.  A table that cannot be loaded is logged
and reported with its cause; it keeps its previous version, and the others go on.  So is one
that lacks a column.  A user's SQL script may follow the tables.  The regional views come
last, each as soon as every table it reads has a version.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from countrylake.operators.resolve import ALIAS, NAME, attach_code, broadcast_codes
from countrylake.plans import datasets
from countrylake.plans.published import VIEW_TABLES, Layout, published_views
from countrylake.plans.views import INCIDENT_COLUMNS
from countrylake.session import read_table, table_path
from countrylake.sinks.tables import (
    FINGERPRINT_PROPERTY,
    drop_old_versions,
    ensure_namespace,
    load_probe,
    replace_table,
    stored_versions,
    table_property,
)
from countrylake.sinks.views import publish_view, run_script
from countrylake.sources.indicators import empty_answers
from countrylake.sources.seed import COUNTRY_REQUIRED, seed_aliases, seed_countries

RAW_TABLES = (
    "countries", "country_aliases", "incidents", "quake_feed", "crime_stats", "series_wide",
    "ranking_pages", "indicator_payloads", "sheet_payloads",
)
ROW_COUNT_PROPERTY = "countrylake.row_count"
MATCHED_PROPERTY = "countrylake.matched_rows"
SOURCE_PROPERTY = "countrylake.source"

MATCHED_COLUMN = "_matched"

log = logging.getLogger(__name__)

SEED_TABLES = ("country_data", "country_name_mapping")
# The tables the dataset jobs load, in the order they are written.
DATASET_TABLES = (
    "earthquake_data", "global_terrorism_db", "unodc_homicide", "unodc_violent_crime", "unodc_corruption",
    "global_terrorism_index", "worldbank_crime_terror", "knoema_burglary", "knoema_homicide", "knoema_crime",
    "acronyms", "project_assets",
)


def namespace_of(table: str, layout: Layout) -> str:
    """Where a dataset table lives: spreadsheet tabs apart from the loaded feeds."""
    return layout.internal if table in ("acronyms", "project_assets") else layout.external


class Inputs(Mapping[str, DataFrame]):
    """The raw tables of a folder by name, each opened when it is first used; ``frames`` stand in for some of them."""

    def __init__(self, spark: SparkSession, folder: str, frames: Mapping[str, DataFrame] | None = None):
        self.spark, self.folder, self._frames, self._read = spark, folder, dict(frames or {}), {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if name not in RAW_TABLES:
            raise KeyError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.folder, name)
        return self._read[name]

    def __iter__(self):
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)

    def replaced(self, frames: Mapping[str, DataFrame]) -> Inputs:
        """These inputs with other rows for some tables."""
        return Inputs(self.spark, self.folder, {**self._frames, **frames})

    def signature(self, name: str) -> list:
        """What a table reads: its schema and its files' names, sizes and times, listed and combined by Spark.

        A stand-in never counts as unchanged.
        """
        if name in self._frames:
            return [uuid.uuid4().hex]
        schema = self[name].schema.json()
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(self.folder, name))
        state = files.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
        return [schema, *state]


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """The raw input tables of a folder, by name."""
    return Inputs(spark, folder)


@dataclass
class TableSpec:
    """How one warehouse table is built."""

    name: str
    namespace: str
    build: Callable[[], DataFrame]
    inputs: Sequence[str]
    keyed: bool = True
    key: Sequence[str] = ()
    required: Sequence[str] = ()
    columns: Sequence[str] = ()  # those without which the table isn't published
    reported: bool = True


class LostColumn(ValueError):
    """A table would be published without a column that it should have."""


@lru_cache(maxsize=1)
def _source_digest() -> str:
    """A digest of the modules that decide what a table holds."""
    root = Path(__file__).resolve().parents[1]
    files = sorted(f for part in ("functions", "operators", "plans", "sources") for f in (root / part).glob("*.py"))
    return hashlib.sha256(b"".join(f.read_bytes() for f in files)).hexdigest()


def fingerprint(spec: TableSpec, signatures: Mapping[str, list], layout: Layout) -> str:
    """A digest of the table's name, layout, source code and inputs, equal in every process."""
    parts = {
        "table": f"{spec.namespace}.{spec.name}",
        "layout": [layout.external, layout.internal, layout.public],
        "source": _source_digest(),
        "inputs": {n: signatures[n] for n in spec.inputs},
    }
    return hashlib.sha256(json.dumps(parts, sort_keys=True).encode()).hexdigest()


def table_specs(inputs: Mapping[str, DataFrame], layout: Layout) -> list[TableSpec]:
    """Every table of the warehouse with its build plan."""
    seed = ("countries", "country_aliases")

    @lru_cache(maxsize=2)
    def codes(match: str) -> DataFrame:
        return broadcast_codes(datasets.lookup_from_seed(*(inputs[name] for name in seed)), match)

    def coded(df: DataFrame, column: str, match: str = ALIAS) -> DataFrame:
        return attach_code(df, None, column, codes=codes(match), matched_column=MATCHED_COLUMN)

    def crime(tag: str) -> Callable[[], DataFrame]:
        return lambda: datasets.crime_stats_dataset(inputs["crime_stats"]).where(F.col("dataset") == tag)

    def series(tag: str) -> Callable[[], DataFrame]:
        column = "location" if tag == "burglary" else "country"
        return lambda: coded(
            datasets.series_tables(datasets.series_dataset(inputs["series_wide"]))[tag], column
        )

    ext, internal, public = layout.external, layout.internal, layout.public
    return [
        TableSpec("country_data", public, lambda: seed_countries(inputs["countries"]), ["countries"],
                  keyed=False, key=["id"], required=COUNTRY_REQUIRED),
        TableSpec("country_name_mapping", public, lambda: seed_aliases(inputs["country_aliases"]),
                  ["country_aliases"]),
        TableSpec("earthquake_data", ext, lambda: datasets.earthquake_dataset(inputs["quake_feed"]),
                  ["quake_feed"], keyed=False, columns=datasets.QUAKE_COLUMNS),
        TableSpec("global_terrorism_db", ext,
                  lambda: coded(datasets.incident_dataset(inputs["incidents"]), "country_txt"),
                  ["incidents", *seed], columns=[c if isinstance(c, str) else c[0] for c in INCIDENT_COLUMNS]),
        TableSpec("unodc_homicide", ext, crime("homicide"), ["crime_stats"], columns=datasets.CRIME_COLUMNS),
        TableSpec("unodc_violent_crime", ext, crime("violent_crime"), ["crime_stats"], columns=datasets.CRIME_COLUMNS),
        TableSpec("unodc_corruption", ext, crime("corruption"), ["crime_stats"], columns=datasets.CRIME_COLUMNS),
        TableSpec("global_terrorism_index", ext,
                  lambda: coded(datasets.ranking_dataset(inputs["ranking_pages"]), "country"),
                  ["ranking_pages", *seed]),
        TableSpec("worldbank_crime_terror", ext,
                  lambda: coded(datasets.indicator_dataset(inputs["indicator_payloads"]), "country", NAME),
                  ["indicator_payloads", *seed]),
        TableSpec("worldbank_payload_issues", ext,
                  lambda: empty_answers(inputs["indicator_payloads"]).drop("payload"),
                  ["indicator_payloads"], keyed=False, reported=False),
        TableSpec("knoema_burglary", ext, series("burglary"), ["series_wide", *seed]),
        TableSpec("knoema_homicide", ext, series("homicide"), ["series_wide", *seed]),
        TableSpec("knoema_crime", ext, series("crime"), ["series_wide", *seed]),
        TableSpec("acronyms", internal, lambda: datasets.acronyms_dataset(inputs["sheet_payloads"]),
                  ["sheet_payloads"], keyed=False),
        TableSpec("project_assets", internal, lambda: datasets.project_assets_dataset(inputs["sheet_payloads"]),
                  ["sheet_payloads"], keyed=False),
    ]


def _check_columns(spark: SparkSession, spec: TableSpec, rows: DataFrame) -> None:
    """Refuse a table without its declared columns, or without one that the same code gave its previous version."""
    full = f"{spec.namespace}.{spec.name}"
    expected = list(spec.columns)
    if table_property(spark, full, SOURCE_PROPERTY) == _source_digest():
        expected += [c for c in spark.table(full).columns if not (spec.keyed and c == "id")]
    lost = [c for c in dict.fromkeys(expected) if c not in rows.columns]
    if lost:
        raise LostColumn(f"{spec.name} would lose the column {', '.join(lost)}, which its source no longer has")


def _write_table(spark: SparkSession, spec: TableSpec, mark: str) -> None:
    """Compute and write a table once, counting its rows on the way, and publish it."""
    rows, counts = spec.build(), Observation()
    _check_columns(spark, spec, rows)
    measures = {ROW_COUNT_PROPERTY: F.count(F.lit(1))}
    if MATCHED_COLUMN in rows.columns:
        measures[MATCHED_PROPERTY] = F.count_if(MATCHED_COLUMN)
    counted = rows.observe(counts, *[m.alias(name) for name, m in measures.items()]).drop(MATCHED_COLUMN)

    def properties(staging: str) -> dict[str, str]:
        found = counts.get  # empty where Spark saw before it ran that there are no rows
        return {SOURCE_PROPERTY: _source_digest()} | {name: str(found.get(name, 0)) for name in measures}

    replace_table(counted, spec.name, spec.namespace, key=list(spec.key) or None, required=spec.required,
                  fingerprint=mark, properties=properties, numbered="id" if spec.keyed else None)


def _cause(error: Exception) -> str:
    return str(error).strip().split("\n\n")[0] or type(error).__name__


def build_tables(
    spark: SparkSession,
    inputs: Inputs,
    layout: Layout = Layout(),
    only: Sequence[str] | None = None,
    rebuild: bool = False,
) -> list[dict]:
    """Write every (or every named) warehouse table whose inputs changed, or all with ``rebuild``; report each.

    A row has ``table_name``, ``row_count`` of the rows a reader now finds (None without a version), ``matched_rows``
    and ``error``: the cause when the table could not be loaded, else None.
    """
    for ns in (layout.external, layout.internal, layout.public):
        ensure_namespace(spark, ns)
    specs = [s for s in table_specs(inputs, layout) if only is None or s.name in only]
    signatures: dict[str, list] = {}
    report = []
    for spec in specs:
        full, error = f"{spec.namespace}.{spec.name}", None
        try:
            for name in spec.inputs:
                if name not in signatures:
                    signatures[name] = inputs.signature(name)
            mark = fingerprint(spec, signatures, layout)
            if rebuild or table_property(spark, full, FINGERPRINT_PROPERTY) != mark:
                _write_table(spark, spec, mark)
        except Exception as e:
            log.exception("%s was not loaded; its previous version stays", full)
            error = _cause(e)
        if spec.reported or error:
            rows, matched = (table_property(spark, full, p) for p in (ROW_COUNT_PROPERTY, MATCHED_PROPERTY))
            report.append(
                {
                    "table_name": spec.name,
                    "row_count": int(rows) if rows is not None else None,
                    "matched_rows": int(matched) if matched is not None else None,
                    "error": error,
                }
            )
    return report


def build_views(
    spark: SparkSession, layout: Layout = Layout(), include_undeployed: bool = False, only: Sequence[str] | None = None
) -> list[dict]:
    """Create or replace every (or every named) regional view whose tables can be read; report each as ``build_tables``.

    A view over a table that never loaded, or that can't be created, is left as it is and reported with the cause.
    """
    ensure_namespace(spark, layout.public)
    report = []
    for name, sql in published_views(layout, include_undeployed).items():
        if only is not None and name not in only:
            continue
        full, rows, error = f"{layout.public}.{name}", None, None
        tables = [f"{layout.public if t in SEED_TABLES else namespace_of(t, layout)}.{t}" for t in VIEW_TABLES[name]]
        missing = [t for t in tables if not spark.catalog.tableExists(t)]
        try:
            if missing:
                raise LookupError(f"{name} reads {', '.join(missing)}, which never loaded")
            publish_view(spark, full, sql)
        except Exception as e:
            log.exception("%s was not published", full)
            error = _cause(e)
        if not missing and spark.catalog.tableExists(full):
            rows = spark.table(full).count()
        report.append({"table_name": name, "row_count": rows, "matched_rows": None, "error": error})
    return report


def publish_views(
    spark: SparkSession, layout: Layout = Layout(), include_undeployed: bool = False, only: Sequence[str] | None = None
) -> DataFrame:
    """Create or replace the regional views; ``(view_name, row_count)`` per published view."""
    counts = [(r["table_name"], r["row_count"]) for r in build_views(spark, layout, include_undeployed, only) if not r["error"]]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def warehouse_refresh(
    spark: SparkSession,
    inputs: Inputs,
    layout: Layout = Layout(),
    script: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Rebuild the warehouse: ``(table_name, row_count, loaded, matched_rows, state, error)`` per object.

    ``state`` is ``published``; or, with the cause in ``error``, ``kept`` where an earlier version stays readable and
    ``missing`` where there is none.  ``script``, a SQL file, runs over the written tables; the tables it creates
    become warehouse tables.
    """
    report = build_tables(spark, inputs, layout, rebuild=rebuild)
    if script:
        made = run_script(spark, script, layout.public)
        report += [{"table_name": t, "row_count": n, "matched_rows": None, "error": None} for t, n in made.items()]
    report += build_views(spark, layout)
    out = []
    for r in report:
        state = "published" if r["error"] is None else "missing" if r["row_count"] is None else "kept"
        loaded = r["error"] is None and r["row_count"] > 0
        out.append((r["table_name"], r["row_count"], loaded, r["matched_rows"], state, r["error"]))
    schema = "table_name string, row_count bigint, loaded boolean, matched_rows bigint, state string, error string"
    return spark.createDataFrame(out, schema)


def stored_tables(layout: Layout = Layout()) -> list[str]:
    """Full names of the tables that a refresh reports and stores, views left out."""
    return [f"{layout.public}.{t}" for t in SEED_TABLES] + [f"{namespace_of(t, layout)}.{t}" for t in DATASET_TABLES]


def warehouse_cleanup(spark: SparkSession, layout: Layout = Layout(), keep: int = 1) -> DataFrame:
    """Drop the replaced versions that this process wrote: ``(table_name, row_count, stored_rows, freed_bytes)`` per table.

    ``keep`` versions of each table stay, the current one included, and so does one that is being read.
    ``stored_rows`` counts the rows of all versions that the warehouse then holds.
    """
    out = []
    for table in stored_tables(layout):
        if spark.catalog.tableExists(table):
            freed = drop_old_versions(spark, table, keep)
            namespace, name = table.rsplit(".", 1)
            stored = sum(spark.table(f"{namespace}.{v}").count() for v in stored_versions(spark, table))
            out.append((name, spark.table(table).count(), stored, freed))
    return spark.createDataFrame(out, "table_name string, row_count bigint, stored_rows bigint, freed_bytes bigint")


def probe_dataset_tables(spark: SparkSession, layout: Layout = Layout()) -> DataFrame:
    """``(table_name, loaded)`` for each table the dataset jobs write."""
    return load_probe(spark, [f"{namespace_of(n, layout)}.{n}" for n in DATASET_TABLES])
