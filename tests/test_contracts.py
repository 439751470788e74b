"""Behaviour around the rows: folder-shaped streams, restarts, required columns, strict times and CSV types."""

from __future__ import annotations

import os

import pytest
from folders import data_folder
from pyspark.sql import functions as F

from countrylake import jobs, streaming
from countrylake.functions import normalize_timestamp
from countrylake.sinks.tables import replace_table
from countrylake.sources.files import csv_scan
from countrylake.streaming import quakes


def test_registered_stream_reads_a_folder_and_resumes(spark, scratch_dir):
    feed = spark.read.parquet(f"{data_folder('sf0.001')}/quake_feed.parquet")
    target = f"{scratch_dir}/quake_feed.parquet"
    feed.where("seq % 2 = 0").repartition(3).write.parquet(target)
    first = jobs.quake_stream_ingest(spark, scratch_dir).count()
    feed.where("seq % 2 = 1").coalesce(1).write.mode("append").parquet(target)  # late reports
    rows = jobs.quake_stream_ingest(spark, scratch_dir)
    events = feed.select("net", "event_code").distinct().count()
    assert 0 < first <= events == rows.count()
    table = f"quake_latest_{streaming.stream_name(scratch_dir)}"
    log = spark.table(f"streams.{table}_log").count()
    assert events < log <= feed.count()  # late reports were added, stored ones not written again
    streaming.compact(spark, "streams", table, quakes.KEY, quakes.NEWEST)
    assert spark.table(f"streams.{table}_log").count() == events
    assert jobs.quake_stream_ingest(spark, scratch_dir).count() == events


def test_registered_payload_stream_resumes_and_replaces_pages(spark, scratch_dir):
    landed = spark.read.parquet(f"{data_folder('sf0.001')}/indicator_payloads.parquet")
    target = f"{scratch_dir}/indicator_payloads.parquet"
    landed.where("fetch_id % 2 = 0").write.parquet(target)
    jobs.payload_stream_flatten(spark, scratch_dir)
    landed.where("fetch_id % 2 = 1").write.mode("append").parquet(target)
    columns = ["metric", "country", "year", "value"]
    found = jobs.payload_stream_flatten(spark, scratch_dir).select(columns)
    expected = jobs.indicator_dataset(spark, scratch_dir).select(columns)
    assert expected.count() and not expected.exceptAll(found).count() and not found.exceptAll(expected).count()


def test_required_column_without_a_key_blocks_publishing(spark):
    frame = spark.createDataFrame([(1, "a"), (2, None)], "n int, name string")
    with pytest.raises(Exception, match="null_required"):
        replace_table(frame, "required_only", "contract_checks", required=["name"])
    replace_table(frame.where("n = 1").union(frame.where("n = 1")), "required_only", "contract_checks", required=["name"])
    assert spark.table("contract_checks.required_only").count() == 2


@pytest.mark.parametrize("text", ["2023", "10:00", "2023-02-21", "2023-02-21T10:00:00"])
def test_partial_times_fail(spark, text):
    with pytest.raises(Exception, match="timestamp"):
        spark.createDataFrame([(text,)], "t string").select(normalize_timestamp("t")).collect()


def test_csv_keeps_booleans_and_long_integers_as_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.csv")
    with open(path, "w") as out:
        out.write("flag,big,n,x\ntrue,123456789012345678901234567890,1,1.5\n")
    assert [t for _, t in csv_scan(spark, path).dtypes] == ["string", "string", "bigint", "double"]


def test_distinct_variables_within_five_percent(spark):
    folder = data_folder("sf0.1")
    series = spark.read.parquet(f"{folder}/series_wide.parquet")
    exact = series.groupBy("dataset", "country").agg(F.count_distinct("variable").alias("exact"))
    found = jobs.approx_distinct_variables(spark, folder)
    off = found.join(exact, ["dataset", "country"]).where("abs(variables - exact) > 0.05 * exact")
    assert off.count() == 0
