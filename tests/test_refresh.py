"""Refreshes that meet gaps: broken sources, lost columns, old versions and changed rows."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from folders import data_folder
from pyspark.sql import functions as F
from rowsets import norm

from countrylake import loads
from countrylake.plans import refresh
from countrylake.plans.changes import changed_rows, record_changes, table_versions
from countrylake.plans.published import VIEW_TABLES, Layout
from countrylake.sinks.tables import drop_old_versions, reading, replace_table, stored_versions
from countrylake.sources.files import csv_scan, workbook_rows

# A column that each source can't do without, and the tables that need the source.
NEEDED = {
    "incidents": ("iyear", {"global_terrorism_db"}),
    "quake_feed": ("place", {"earthquake_data"}),
    "crime_stats": ("year", {"unodc_homicide", "unodc_violent_crime", "unodc_corruption"}),
    "series_wide": ("variable", {"knoema_burglary", "knoema_homicide", "knoema_crime"}),
    "ranking_pages": ("text", {"global_terrorism_index"}),
    "indicator_payloads": ("payload", {"worldbank_crime_terror", "worldbank_payload_issues"}),
    "sheet_payloads": ("payload", {"acronyms", "project_assets"}),
}


def new_layout():
    tag = uuid.uuid4().hex[:8]
    return Layout(f"e_{tag}", f"i_{tag}", f"w_{tag}")


def states(report):
    return {r["table_name"]: (r["state"], r["row_count"], r["error"]) for r in report.collect()}


@pytest.fixture(scope="module")
def warehouse(spark):
    layout, inputs = new_layout(), refresh.read_inputs(spark, data_folder("sf0.001"))
    return layout, inputs, states(refresh.warehouse_refresh(spark, inputs, layout))


@pytest.mark.parametrize("source", NEEDED)
def test_a_source_without_a_column_leaves_its_tables_as_they_were(spark, warehouse, source):
    layout, inputs, before = warehouse
    column, tables = NEEDED[source]
    after = states(refresh.warehouse_refresh(spark, inputs.replaced({source: inputs[source].drop(column)}), layout))
    assert {t for t, (state, _, _) in after.items() if state != "published"} - {"worldbank_payload_issues"} == tables - {"worldbank_payload_issues"}
    assert {t: after[t][1] for t in before} == {t: rows for t, (_, rows, _) in before.items()}
    assert all(column in after[t][2] for t in tables)


def test_sources_that_never_loaded_are_reported_with_their_views(spark):
    layout, inputs = new_layout(), refresh.read_inputs(spark, data_folder("sf0.001"))
    broken = inputs.replaced({source: inputs[source].drop(column) for source, (column, _) in NEEDED.items()})
    lost = set().union(*(tables for _, tables in NEEDED.values()))
    for _ in range(2):
        found = states(refresh.warehouse_refresh(spark, broken, layout))
        assert {t for t, (state, rows, _) in found.items() if state == "missing" and rows is None} == lost | {
            view for view, tables in VIEW_TABLES.items() if view in found and lost & set(tables)
        }
        assert found["proper_country"][0] == found["country_data"][0] == "published"


def test_old_versions_go_unless_they_are_read(spark):
    space, table = f"t_{uuid.uuid4().hex[:8]}", "numbers"
    full = f"{space}.{table}"
    replace_table(spark.range(10), table, space, numbered="place")
    with reading(spark, full) as rows:
        replace_table(spark.range(20), table, space, numbered="place")
        assert drop_old_versions(spark, full) == 0 and len(stored_versions(spark, full)) == 2
        assert sorted(r["place"] for r in rows.collect()) == list(range(1, 11))
    replace_table(spark.range(30).repartition(7), table, space, numbered="place")
    assert drop_old_versions(spark, full, keep=2) > 0 and len(stored_versions(spark, full)) == 2
    assert drop_old_versions(spark, full) > 0 and drop_old_versions(spark, full) == 0
    assert sorted(r["place"] for r in spark.table(full).collect()) == list(range(1, 31))
    assert [t.name for t in spark.catalog.listTables(space) if "__v" in t.name and not t.name.endswith("__files")] == stored_versions(spark, full)


def test_cleanup_keeps_what_readers_find(spark):
    for row in loads.warehouse_cleanup(spark, data_folder("sf0.001")).collect():
        assert row["row_count"] == row["stored_rows"] > 0 and row["freed_bytes"] > 0
    assert refresh.warehouse_cleanup(spark, loads.CLEANED).agg(F.sum("freed_bytes")).first()[0] == 0


def test_changed_rows_pair_copies_off(spark):
    nan = float("nan")
    old = [(1, "a", 1.0)] * 3 + [(2, None, nan), (3, None, None), (None, "x", 0.5), (4, "gone", 1.0)]
    new = [(1, "a", 1.0)] + [(2, None, nan)] * 3 + [(3, None, None), (0, "x", 0.5), (None, None, None)]
    frames = [spark.createDataFrame(rows, "n int, s string, v double").withColumn("id", F.monotonically_increasing_id()) for rows in (old, new)]
    count = [Counter(tuple(map(norm, r)) for r in rows) for rows in (old, new)]
    found = Counter((r["change"], norm(r["n"]), norm(r["s"]), norm(r["v"])) for r in changed_rows(*frames).collect())
    assert found == Counter({("added", *r): n for r, n in (count[1] - count[0]).items()}) + Counter({("removed", *r): n for r, n in (count[0] - count[1]).items()})


def test_changed_rows_broadcast_nothing(spark):
    old, new = (spark.range(n).selectExpr("id AS n", "repeat('x', 100) AS s") for n in (50, 60))
    changes = changed_rows(old, new)
    assert changes.groupBy("change").count().collect() == [("added", 10)]
    assert "Broadcast" not in changes._jdf.queryExecution().executedPlan().toString()


def test_changes_of_a_refresh_are_kept(spark, warehouse):
    layout, inputs, _ = warehouse
    earlier, quakes = table_versions(spark, layout), inputs["quake_feed"]
    refresh.build_tables(spark, inputs.replaced({"quake_feed": quakes.unionAll(quakes.limit(5))}), layout, only=["earthquake_data"])
    changes = {r["table_name"]: tuple(r)[1:] for r in record_changes(spark, earlier, layout).collect()}
    rows = quakes.count()
    assert changes.pop("earthquake_data") == (rows, rows + 5, 5, 0) and len(changes) == 11
    assert all(before == after and added == removed == 0 for before, after, added, removed in changes.values())
    assert spark.table(f"{layout.external}.earthquake_data_changes").count() == 5


def write(folder, **files):
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as out:
            out.write(text)


def test_csv_files_are_read_by_their_own_headers(spark, scratch_dir):
    write(scratch_dir, one="a,b,c\n1,x,\n2,\"y,z\",\n", two="B,a\r\nNA,3\r\n", three="c,a,b\n0.5,4,w\n")
    rows = csv_scan(spark, scratch_dir)
    assert dict(rows.dtypes) == {"a": "bigint", "b": "string", "c": "double"}
    assert {(r["a"], r["b"], r["c"]) for r in rows.collect()} == {(1, "x", None), (2, "y,z", None), (3, "NA", None), (4, "w", 0.5)}
    typed = csv_scan(spark, scratch_dir, schema="b string, a double, d string")
    assert typed.columns == ["b", "a", "d"] and {tuple(r) for r in typed.collect()} == {
        ("x", 1.0, None), ("y,z", 2.0, None), ("NA", 3.0, None), ("w", 4.0, None)
    }


def test_an_empty_workbook_value_is_missing():
    import io
    import zipfile

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rels}"><sheets><sheet name="s" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="r1" Target="worksheets/a.xml"/></Relationships>',
        "xl/worksheets/a.xml": f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1"><v/></c><c r="B1"><v>2</v></c><c r="C1" t="s"><v/></c></row></sheetData></worksheet>',
    }
    stored = io.BytesIO()
    with zipfile.ZipFile(stored, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    assert list(workbook_rows(stored.getvalue())) == [(1, [None, "2", None])]
