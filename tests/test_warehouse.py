"""Writes: table replacement, the refresh, published views, streams, sources and plans."""

from __future__ import annotations

import io
import os
import time
import uuid
import zipfile
from collections import Counter

import pytest
from folders import data_folder
from pyspark.sql import functions as F

from countrylake import jobs
from countrylake.plans import refresh
from countrylake.plans.published import Layout
from countrylake.sinks.tables import load_probe, replace_table
from countrylake.sinks.views import drop_view, sql_file_transform
from countrylake.sources.files import csv_scan, workbook_files, xlsx_scan
from countrylake.sources.indicators import empty_answers, indicator_fetch, replay_transport, slot_transport
from countrylake.streaming import payload_observations, payload_stream_flatten, quake_stream_ingest


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_replace_table_swaps_and_survives_a_failed_write(spark):
    ns = "t_" + uuid.uuid4().hex[:8]
    replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), "dim", ns, key=["id"])
    assert rows_of(spark.table(f"{ns}.dim")) == Counter([(1, "a"), (2, "b")])
    # Next version computed from the current one: never overwritten in place.
    replace_table(spark.table(f"{ns}.dim").withColumn("v", F.upper("v")), "dim", ns, key=["id"])
    assert rows_of(spark.table(f"{ns}.dim")) == Counter([(1, "A"), (2, "B")])
    failing = spark.createDataFrame([(3, "c")], "id int, v string").withColumn("v", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        replace_table(failing, "dim", ns)
    duplicated = spark.createDataFrame([(1, "x"), (1, "y")], "id int, v string")
    with pytest.raises(Exception, match="constraints"):
        replace_table(duplicated, "dim", ns, key=["id"])
    assert rows_of(spark.table(f"{ns}.dim")) == Counter([(1, "A"), (2, "B")])
    probe = {r["table_name"]: r["loaded"] for r in load_probe(spark, [f"{ns}.dim", f"{ns}.absent"]).collect()}
    assert probe == {"dim": True, "absent": False}


def test_refresh_publishes_views_equal_to_the_jobs_and_is_repeatable(spark):
    folder = data_folder("sf0.001")
    layout = Layout("ext_" + uuid.uuid4().hex[:6], "int_" + uuid.uuid4().hex[:6], "pub_" + uuid.uuid4().hex[:6])
    inputs = refresh.read_inputs(spark, folder)
    first = {r["table_name"]: tuple(r) for r in refresh.warehouse_refresh(spark, inputs, layout).collect()}
    assert len(first) == 20 and all(v[2] for v in first.values())
    pairs = {
        "knoema_middle_east_data_full": jobs.regional_series_history,
        "knoema_middle_east_data_latest_record": jobs.regional_series_latest,
        "terrorism_middle_east": jobs.regional_incidents,
        "unodc_middle_east": jobs.regional_crime_stats,
        "worldbank_middle_east": jobs.regional_indicators,
        "proper_country": jobs.country_lookup,
    }
    for view, job in pairs.items():
        assert rows_of(spark.table(f"{layout.public}.{view}")) == rows_of(job(spark, folder)), view
    audit = {r["table_name"]: r["updated_rows"] for r in jobs.match_count_audit(spark, folder).collect()}
    assert {k: first[k][3] for k in audit} == audit
    from countrylake.sinks.tables import PRIMARY_KEY_PROPERTY, table_property

    assert table_property(spark, f"{layout.external}.unodc_homicide", PRIMARY_KEY_PROPERTY) == "id"
    ids = spark.table(f"{layout.external}.unodc_homicide").select("id")
    assert sorted(r[0] for r in ids.collect()) == list(range(1, ids.count() + 1))
    versions_before = {t.name for t in spark.catalog.listTables(layout.external)}
    second = {r["table_name"]: tuple(r) for r in refresh.warehouse_refresh(spark, inputs, layout).collect()}
    assert second == first
    assert {t.name for t in spark.catalog.listTables(layout.external)} == versions_before  # nothing rebuilt
    drop_view(spark, f"{layout.public}.proper_country")
    drop_view(spark, f"{layout.public}.proper_country")
    assert not spark.catalog.tableExists(f"{layout.public}.proper_country")


def _split_into_files(spark, folder, name, target, parts):
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    df.repartition(parts).write.parquet(target)
    return df.schema


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_streams_do_not_depend_on_batching(spark, scratch_dir, files_per_batch):
    folder = data_folder("odd")
    ns = "s_" + uuid.uuid4().hex[:8]
    quake_dir, payload_dir = os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "p")
    qschema = _split_into_files(spark, folder, "quake_feed", quake_dir, 5)
    pschema = _split_into_files(spark, folder, "indicator_payloads", payload_dir, 4)
    quakes = spark.readStream.schema(qschema).option("maxFilesPerTrigger", files_per_batch).parquet(quake_dir)
    quake_stream_ingest(quakes, ns, "quakes", os.path.join(scratch_dir, "cq")).awaitTermination()
    expected = jobs.latest_record_per_key(spark, folder).drop("seq")
    got = spark.table(f"{ns}.quakes")
    assert got.count() == expected.count()
    assert rows_of(got.select("event_code", "updated", "mag")) == rows_of(expected.select("event_code", "updated", "mag"))
    # A restart over the same checkpoint resumes without double rows.
    quake_stream_ingest(
        spark.readStream.schema(qschema).parquet(quake_dir), ns, "quakes", os.path.join(scratch_dir, "cq")
    ).awaitTermination()
    assert spark.table(f"{ns}.quakes").count() == expected.count()
    payloads = spark.readStream.schema(pschema).option("maxFilesPerTrigger", files_per_batch).parquet(payload_dir)
    payload_stream_flatten(payloads, ns, "obs", os.path.join(scratch_dir, "cp")).awaitTermination()
    assert rows_of(payload_observations(spark, ns, "obs").drop("indicator_id", "page")) == rows_of(
        jobs.indicator_dataset(spark, folder)
    )
    assert spark.table(f"{ns}.obs_quarantine").count() > 0


def test_indicator_fetch_follows_pages_and_reports_errors(spark):
    # Made-up API answers for the test: a two-page indicator and an error.
    landed = spark.createDataFrame(
        [
            (1, "A", 1, 200, "2024-01-01 00:00:00", '[{"page":1,"pages":2}, [{"indicator":{"value":"m"},"country":{"value":"Oman"},"date":"2020","value":1.5}]]'),
            (2, "A", 2, 200, "2024-01-01 00:01:00", '[{"page":2,"pages":2}, [{"indicator":{"value":"m"},"country":{"value":"Oman"},"date":"2021","value":null}]]'),
            (3, "A", 3, 200, "2024-01-01 00:02:00", '[{"page":3,"pages":3}, []]'),
            (4, "B", 1, 400, "2024-01-01 00:03:00", '[{"message":[{"id":"120"}]}]'),
        ],
        "fetch_id long, indicator_id string, page int, http_status int, fetched_at string, payload string",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    answers = indicator_fetch(landed.select("indicator_id"), replay_transport(landed))
    assert sorted((r["indicator_id"], r["page"], r["http_status"]) for r in answers.collect()) == [
        ("A", 1, 200), ("A", 2, 200), ("B", 1, 400),
    ]
    assert [(r["indicator_id"], r["reason"]) for r in empty_answers(answers).collect()] == [("B", "error status")]


def test_fetching_keeps_to_its_request_slots(spark, scratch_dir):
    def request(indicator_id, page):  # a made-up API that records how many others are being answered
        mine = os.path.join(scratch_dir, f"{indicator_id}-{page}")
        open(mine, "w").close()
        time.sleep(0.05)
        at_once = sum(not name.endswith("done") for name in os.listdir(scratch_dir))
        os.rename(mine, mine + "done")
        return 200, f'[{{"pages":2}}, [{{"value":{at_once}}}]]'

    ids = spark.range(12).select(F.concat(F.lit("I"), "id").alias("indicator_id")).repartition(6)
    answers = indicator_fetch(ids, slot_transport(request, quota=2)).collect()
    assert len(os.listdir(scratch_dir)) == len(answers) == 24  # every page is asked for once
    assert all(int(r["payload"].split('"value":')[1][0]) <= 2 for r in answers)


def test_csv_scan_keeps_text_and_rejects_other_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "codes.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('code,name,n,when\nNA,"Windhoek, Namibia",1,2023-01-02T00:00:00Z\nOM,Muscat,,2023-01-03T00:00:00Z\n')
    df = csv_scan(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("code", "string"), ("name", "string"), ("n", "bigint"), ("when", "string"),
    ]
    assert [tuple(r) for r in df.orderBy("code").collect()] == [
        ("NA", "Windhoek, Namibia", 1, "2023-01-02T00:00:00Z"), ("OM", "Muscat", None, "2023-01-03T00:00:00Z"),
    ]
    with pytest.raises(ValueError, match="unsupported"):
        csv_scan(spark, os.path.join(scratch_dir, "report.pdf"))


def _tiny_workbook(header=("Year", "country", "value")) -> bytes:
    # A made-up two-column workbook with a shared string, an inline string and a skipped cell.
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    files = {
        "xl/workbook.xml": f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {ns}><si><t>{header[0]}</t></si><si><r><t>{header[1][:3]}</t></r><r><t>{header[1][3:]}</t></r></si><si><t>Oman</t></si></sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {ns}><sheetData>'
        f'<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>{header[2]}</t></is></c></row>'
        '<row r="2"><c r="A2"><v>2019</v></c><c r="B2" t="s"><v>2</v></c><c r="C2"><v>1.5</v></c></row>'
        '<row r="3"><c r="A3"><v>2020</v></c><c r="C3"><v>2</v></c></row>'
        "</sheetData></worksheet>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


def _write_books(folder, **books):
    os.makedirs(folder)
    for name, header in books.items():
        with open(os.path.join(folder, f"{name}.xlsx"), "wb") as fh:
            fh.write(_tiny_workbook(header))


def test_xlsx_scan_binds_each_workbook_by_its_own_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "books")
    _write_books(folder, a=("Year", "country", "value"), b=("value", "Country", "year"))
    df = xlsx_scan(workbook_files(spark, folder), "year long, country string, value double")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields[3:]] == [
        ("year", "bigint"), ("country", "string"), ("value", "double"),
    ]
    assert sorted(tuple(r)[1:] for r in df.collect()) == [
        ("a.xlsx", 2, 2019, "Oman", 1.5), ("a.xlsx", 3, 2020, None, 2.0),
        ("b.xlsx", 2, 1, "Oman", 2019.0), ("b.xlsx", 3, 2, None, 2020.0),
    ]


def test_xlsx_scan_names_the_file_and_the_missing_column(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "books")
    _write_books(folder, a=("Year", "country", "value"), other=("Year", "country", "amount"))
    with pytest.raises(Exception, match="other.xlsx has no column value"):
        xlsx_scan(workbook_files(spark, folder), "value double").collect()


def test_sql_script_runs_as_one_step(spark):
    c = spark.createDataFrame([(1, "Oman")], "id int, name string")
    out = sql_file_transform(
        spark, "CREATE OR REPLACE TEMPORARY VIEW x AS SELECT id + 1 AS id, name FROM c; SELECT * FROM x;", {"c": c}
    )
    assert [tuple(r) for r in out.collect()] == [(2, "Oman")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_broadcast_the_lookup_and_push_filters(spark):
    folder = data_folder("sf0.01")
    incidents = _plan(jobs.regional_incidents(spark, folder))
    # The fact rows meet the code table in a broadcast join; only the dimension build shuffles.
    assert "BroadcastHashJoin [country_txt" in incidents and "LeftOuter, BuildRight" in incidents
    assert "SortMergeJoin [country_txt" not in incidents
    assert "PushedFilters: [In(country_txt" in incidents or "PushedFilters: [IsNotNull(country_txt), In(country_txt" in incidents
    for job in (jobs.regional_series_latest, jobs.regional_indicators, jobs.regional_crime_stats, jobs.incident_country_year_summary):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
        assert "Window" not in plan  # no single-partition window over fact rows


def test_wide_series_scan_names_a_missing_dimension(spark):
    from countrylake.sources.series import MissingDimension, wide_series_scan

    df = spark.createDataFrame([("a", 1.0, "u")], "country string, d2000_01_01 double, unit string")
    with pytest.raises(MissingDimension, match="'dataset'"):
        wide_series_scan(df)
    assert wide_series_scan(df, ["country"]).columns == ["country", "d2000_01_01"]
