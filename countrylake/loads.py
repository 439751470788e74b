"""Jobs that write: each builds its warehouse tables or view from the raw folder and returns the published rows.

The functions take (spark, folder) as those of ``jobs`` do, which compute the same rows without writing them.  Tables
whose inputs did not change since they were written are not rebuilt.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from countrylake import jobs
from countrylake.plans import datasets, places, refresh
from countrylake.plans.published import VIEW_TABLES, Layout
from countrylake.session import read_table
from countrylake.sinks.tables import load_probe, replace_table
from countrylake.sinks.views import run_script
from countrylake.sources.indicators import empty_answers

CODED_TABLES = (
    "global_terrorism_db", "global_terrorism_index", "worldbank_crime_terror",
    "knoema_burglary", "knoema_crime", "knoema_homicide",
)
CRIME_TABLES = ("unodc_homicide", "unodc_violent_crime", "unodc_corruption")
CLEANED = Layout("cleaned_external", "cleaned_internal", "cleaned_warehouse")
COVERAGE_SCRIPT = Path(__file__).parent / "plans" / "country_coverage.sql"
ALIAS_SCRIPT = Path(__file__).parent / "plans" / "alias_coverage.sql"

log = logging.getLogger(__name__)


class NotLoaded(RuntimeError):
    """A table could not be loaded."""


def _load(spark: SparkSession, folder: str, names: Sequence[str], layout: Layout = Layout()) -> None:
    for row in refresh.build_tables(spark, refresh.read_inputs(spark, folder), layout, only=names):
        if row["error"]:
            raise NotLoaded(f"{row['table_name']}: {row['error']}")


def _dataset(spark: SparkSession, folder: str, name: str, leave_out: Sequence[str] = ("id", "country_code")) -> DataFrame:
    """Load one dataset's table, probe that it can be read, and return its rows."""
    _load(spark, folder, [name])
    table = f"{refresh.namespace_of(name, Layout())}.{name}"
    if not load_probe(spark, [table]).first()["loaded"]:
        log.warning("%s holds no rows", table)
    return spark.table(table).drop(*leave_out)


def _view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the tables that a view reads, publish it and return its rows."""
    _load(spark, folder, VIEW_TABLES[name])
    refresh.publish_views(spark, Layout(), include_undeployed=True, only=[name])
    return spark.table(f"{Layout().public}.{name}")


def seed_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the country and alias tables; return the countries."""
    _load(spark, folder, ["country_data", "country_name_mapping"])
    return spark.table(f"{Layout().public}.country_data")


def earthquake_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the seismic export."""
    return _dataset(spark, folder, "earthquake_data")


def crime_stats_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three crime-statistics tables; return them stacked."""
    first, second, third = (_dataset(spark, folder, name) for name in CRIME_TABLES)
    return first.unionByName(second).unionByName(third)


def ranking_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the yearly ranking tables."""
    return _dataset(spark, folder, "global_terrorism_index")


def indicator_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the indicator table and the list of payloads without observations; return the indicators."""
    _load(spark, folder, ["worldbank_payload_issues"])
    return _dataset(spark, folder, "worldbank_crime_terror")


def indicator_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every page of each indicator, and keep a table of the answers without observations."""
    answers = jobs.indicator_fetch(spark, folder)
    replace_table(empty_answers(answers).drop("payload"), "indicator_fetch_issues", Layout().external)
    return answers


def earthquake_country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the earthquakes with their country codes; return their numbers per country and year."""
    replace_table(jobs.coded_earthquakes(spark, folder), "earthquakes_by_country", Layout().external, key=["event_code"])
    return places.earthquake_country_summary(spark.table(f"{Layout().external}.earthquakes_by_country"))


def acronyms_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the acronyms tab of every spreadsheet fetch."""
    return _dataset(spark, folder, "acronyms")


def project_assets_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the project assets tab of every spreadsheet fetch."""
    return _dataset(spark, folder, "project_assets")


def code_by_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables that are coded by alias; return the rankings with their codes."""
    _load(spark, folder, [t for t in CODED_TABLES if t != "worldbank_crime_terror"])
    return spark.table(f"{Layout().external}.global_terrorism_index").drop("id")


def code_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the indicator table with its country codes."""
    return _dataset(spark, folder, "worldbank_crime_terror", leave_out=["id"])


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stacked crime statistics with a dense id, declared their primary key."""
    replace_table(datasets.crime_stats_dataset(read_table(spark, folder, "crime_stats")), "crime_stats", Layout().external, numbered="id")
    return spark.table(f"{Layout().external}.crime_stats")


def warehouse_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the whole warehouse twice, then free what the first build still takes."""
    inputs = refresh.read_inputs(spark, folder)
    for _ in range(2):
        refresh.warehouse_refresh(spark, inputs, CLEANED, rebuild=True)
    return refresh.warehouse_cleanup(spark, CLEANED)


def country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the country lookup."""
    return _view(spark, folder, "proper_country")


def regional_series_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the regional history of the selected crime series."""
    return _view(spark, folder, "knoema_middle_east_data_full")


def regional_series_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest value of each selected regional series."""
    return _view(spark, folder, "knoema_middle_east_data_latest_record")


def regional_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the incidents in the Gulf states."""
    return _view(spark, folder, "terrorism_middle_east")


def regional_crime_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the crime statistics of the Gulf states."""
    return _view(spark, folder, "unodc_middle_east")


def regional_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the selected regional indicators."""
    return _view(spark, folder, "worldbank_middle_east")


def regional_indicators_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the selected regional indicators of each metric's latest year."""
    return _view(spark, folder, "worldbank_middle_east_2")


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load what the deployed views read, then publish them and count their rows."""
    deployed = [name for name in VIEW_TABLES if name != "worldbank_middle_east_2"]
    _load(spark, folder, sorted({t for name in deployed for t in VIEW_TABLES[name]}))
    return refresh.publish_views(spark, Layout())


def country_coverage(spark: SparkSession, folder: str, script: str = str(COVERAGE_SCRIPT)) -> DataFrame:
    """Run a SQL script file over the coded tables and return the coverage table that it creates."""
    _load(spark, folder, CODED_TABLES)
    run_script(spark, script, Layout().public)
    return spark.table(f"{Layout().public}.country_coverage")


def alias_coverage(spark: SparkSession, folder: str, script: str = str(ALIAS_SCRIPT)) -> DataFrame:
    """Run a SQL script file over the country tables and return the alias coverage table that it creates."""
    _load(spark, folder, refresh.SEED_TABLES)
    run_script(spark, script, Layout().public)
    return spark.table(f"{Layout().public}.alias_coverage")
