"""Jobs that write: their rows, their tables and views, and refreshes that fail, resume or run a script."""

from __future__ import annotations

import os
import subprocess
import sys
import uuid
from pathlib import Path

import pytest
from folders import data_folder
from pyspark.sql import functions as F
from rowsets import assert_same_rows

from countrylake import jobs, loads
from countrylake.oracles import ORACLES
from countrylake.plans import refresh
from countrylake.plans.published import Layout
from countrylake.sinks.views import run_script
from countrylake.sources.indicators import latest_observations

WRITTEN = {
    "seed_dimension": "warehouse.country_data",
    "earthquake_dataset": "external_data.earthquake_data",
    "crime_stats_dataset": "external_data.unodc_corruption",
    "ranking_dataset": "external_data.global_terrorism_index",
    "indicator_dataset": "external_data.worldbank_crime_terror",
    "acronyms_dataset": "internal_data.acronyms",
    "project_assets_dataset": "internal_data.project_assets",
    "code_by_alias": "external_data.knoema_crime",
    "code_by_name": "external_data.worldbank_crime_terror",
    "country_lookup": "warehouse.proper_country",
    "regional_series_history": "warehouse.knoema_middle_east_data_full",
    "regional_series_latest": "warehouse.knoema_middle_east_data_latest_record",
    "regional_incidents": "warehouse.terrorism_middle_east",
    "regional_crime_stats": "warehouse.unodc_middle_east",
    "regional_indicators": "warehouse.worldbank_middle_east",
    "regional_indicators_latest": "warehouse.worldbank_middle_east_2",
}


@pytest.mark.parametrize("name", sorted(WRITTEN))
def test_written_rows_match_their_statement(spark, name):
    folder = data_folder("odd")
    rows = getattr(loads, name)(spark, folder)
    assert spark.catalog.tableExists(WRITTEN[name])
    assert_same_rows(rows, folder, ORACLES[name])


def _layout():
    tag = uuid.uuid4().hex[:8]
    return Layout(f"e_{tag}", f"i_{tag}", f"w_{tag}")


def test_a_broken_source_keeps_its_table_and_the_others_are_renewed(spark):
    layout, inputs = _layout(), refresh.read_inputs(spark, data_folder("sf0.001"))
    names = ["earthquake_data", "unodc_homicide"]
    before = {r["table_name"]: r for r in refresh.build_tables(spark, inputs, layout, only=names)}
    crime = inputs["crime_stats"]
    # Times made up to fail.
    late = inputs["quake_feed"].withColumn("datetime", F.lit("unknown"))
    changed = inputs.replaced({"quake_feed": late, "crime_stats": crime.unionAll(crime)})
    after = {r["table_name"]: r for r in refresh.build_tables(spark, changed, layout, only=names)}
    assert "unknown" in after["earthquake_data"]["error"] and after["unodc_homicide"]["error"] is None
    assert after["earthquake_data"]["row_count"] == before["earthquake_data"]["row_count"]
    assert spark.table(f"{layout.external}.earthquake_data").count() == before["earthquake_data"]["row_count"]
    assert after["unodc_homicide"]["row_count"] == 2 * before["unodc_homicide"]["row_count"]


def test_input_signatures_are_equal_in_another_process(spark):
    folder = data_folder("sf0.001")
    code = (
        "from pyspark.sql import SparkSession; from countrylake.plans import refresh\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        f"print('is', refresh.read_inputs(s, {folder!r}).signature('incidents'))"
    )
    root = str(Path(__file__).resolve().parents[1])
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "SPARK_"))}
    other = subprocess.run([sys.executable, "-c", code], cwd=root, env=env, capture_output=True, text=True, timeout=120)
    found = refresh.read_inputs(spark, folder).signature("incidents")
    assert f"is {found}" in other.stdout


def test_script_publishes_its_tables_and_leaves_nothing_else(spark, scratch_dir):
    spaces = {n.name for n in spark.catalog.listDatabases()}
    temporary = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    path = f"{scratch_dir}/steps.sql"
    Path(path).write_text(
        "-- a comment; with a semicolon\nCREATE TABLE step AS SELECT 'a;b' AS x;\n"
        "CREATE TABLE kept AS SELECT x FROM step;\nDROP TABLE step;\n"
    )
    for _ in range(2):
        assert run_script(spark, path, "scripted") == {"kept": 1}
    assert spark.table("scripted.kept").first()["x"] == "a;b"
    assert {n.name for n in spark.catalog.listDatabases()} == spaces | {"scripted"}
    assert {t.name for t in spark.catalog.listTables() if t.isTemporary} == temporary
    Path(path).write_text("CREATE TABLE kept AS SELECT 1 AS x; SELECT * FROM missing_table;")
    with pytest.raises(Exception, match="missing_table"):
        run_script(spark, path, "scripted")
    assert spark.table("scripted.kept").first()["x"] == "a;b"


def test_coverage_counts_sum_to_the_tables(spark):
    folder = data_folder("odd")
    total = loads.country_coverage(spark, folder).agg(F.sum("incidents"), F.sum("rankings"), F.sum("indicators")).first()
    tables = ("global_terrorism_db", "global_terrorism_index", "worldbank_crime_terror")
    assert list(total) == [spark.table(f"external_data.{t}").count() for t in tables]


def test_a_newer_empty_fetch_replaces_observations_and_no_payload_moves(spark):
    # Made-up API answers for the test.
    full = '[{}, [{"indicator":{"value":"m"},"country":{"value":"Oman"},"date":"2020","value":1}]]'
    rows = spark.createDataFrame(
        [(1, "A", 1, "2024-01-01", full), (2, "A", 1, "2024-01-02", "[{}, []]"), (3, "A", 2, "2024-01-01", full), (4, "B", 1, "2024-01-01", full), (5, "B", 1, "2024-01-03", "[{}]")],
        "fetch_id long, indicator_id string, page int, fetched_at string, payload string",
    )
    assert [tuple(r) for r in latest_observations(rows).collect()] == [("A", 2, "m", "Oman", "2020", 1.0)]
    plan = jobs.regional_indicators(spark, data_folder("odd"))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "payload" in line and ("Aggregate" in line or "Exchange" in line)]


def test_only_wanted_observations_leave_a_page(spark):
    # Made-up API answers for the test: the newer fetch of page 1 no longer holds the wanted country.
    def answer(*rows):
        found = ",".join(f'{{"indicator":{{"value":"{m}"}},"country":{{"value":"{c}"}},"date":"2020","value":1}}' for m, c in rows)
        return f"[{{}}, [{found}]]"

    rows = spark.createDataFrame(
        [(1, "A", 1, "2024-01-01", answer(("m", "Oman"))), (2, "A", 1, "2024-01-02", answer(("m", "Peru"))),
         (3, "A", 2, "2024-01-01", answer(("m", "Oman"), ("x", "Oman"), ("m", "Peru")))],
        "fetch_id long, indicator_id string, page int, fetched_at string, payload string",
    )
    assert [tuple(r)[:4] for r in latest_observations(rows, ["Oman"], ["m"]).collect()] == [("A", 2, "m", "Oman")]
    assert latest_observations(rows, ["Oman"]).count() == 2 and latest_observations(rows).count() == 4


def test_keyed_rows_are_those_of_the_dataset(spark):
    folder = data_folder("odd")
    keyed, plain = loads.surrogate_key(spark, folder), jobs.crime_stats_dataset(spark, folder)
    assert sorted(r["id"] for r in keyed.collect()) == list(range(1, plain.count() + 1))
    assert keyed.drop("id").exceptAll(plain).isEmpty() and plain.exceptAll(keyed.drop("id")).isEmpty()


def test_published_views_hold_what_their_jobs_return(spark):
    folder = data_folder("odd")
    counts = {r["view_name"]: r["row_count"] for r in loads.publish_views(spark, folder).collect()}
    expected = {
        "proper_country": jobs.country_lookup, "knoema_middle_east_data_full": jobs.regional_series_history,
        "knoema_middle_east_data_latest_record": jobs.regional_series_latest, "terrorism_middle_east": jobs.regional_incidents,
        "unodc_middle_east": jobs.regional_crime_stats, "worldbank_middle_east": jobs.regional_indicators,
    }
    assert counts == {name: job(spark, folder).count() for name, job in expected.items()}


def test_probes_replacement_and_alias_script(spark):
    folder = data_folder("odd")
    assert {r["loaded"] for r in jobs.probe_loads(spark, folder).collect()} == {True}
    assert jobs.replace_country_table(spark, folder).exceptAll(jobs.seed_dimension(spark, folder)).isEmpty()
    before = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    found = loads.alias_coverage(spark, folder).agg(F.count("*"), F.sum("aliases")).first()
    known = spark.table("warehouse.country_name_mapping").join(spark.table("warehouse.country_data"), F.expr("name = canonical_name"), "left_semi")
    assert tuple(found) == (spark.table("warehouse.country_data").count(), known.count())
    assert {t.name for t in spark.catalog.listTables() if t.isTemporary} == before


def test_fetched_answers_and_landed_files(spark):
    folder = data_folder("odd")
    assert_same_rows(loads.indicator_fetch(spark, folder), folder, ORACLES["indicator_fetch"])
    assert spark.table("external_data.indicator_fetch_issues").count() > 0
    workbooks = jobs.crime_workbooks(spark, folder)
    assert workbooks.select("file_id", "row_no").distinct().count() == workbooks.count() > 0
    series = jobs.matrix_series(spark, folder)
    assert series.select("export_id", "series_no").distinct().count() == series.count() > 0
