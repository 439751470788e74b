"""Approximate analytics checked against exact answers computed here."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from folders import data_folder
from pyspark.sql import functions as F

from countrylake import jobs
from countrylake.plans import analytics


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_casualty_quantiles_are_group_values_within_the_rank_bound(spark, scale):
    folder = data_folder(scale)
    coded = jobs._incidents_coded(spark, folder)
    exact = defaultdict(list)
    for r in coded.where(F.col("nkill").isNotNull() & ~F.isnan("nkill")).select("country_code", "nkill").collect():
        exact[r[0]].append(r[1])
    got = {r["country_code"]: r for r in jobs.incident_casualty_quantiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for code, values in exact.items():
        values.sort()
        n = len(values)
        row = got[code]
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            v = row[name]
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= q * n <= hi + 1 + slack


def test_quantiles_with_a_hot_group(spark):
    hot = spark.range(0, 30000).select(F.lit("IRQ").alias("country_code"), (F.col("id") % 1000).cast("double").alias("nkill"))
    cold = spark.createDataFrame([("OMN", 1.0), ("OMN", float("nan")), (None, 2.0)], "country_code string, nkill double")
    got = {r["country_code"]: r for r in analytics.incident_casualty_quantiles(hot.unionByName(cold)).collect()}
    assert got["IRQ"]["n"] == 30000 and abs(got["IRQ"]["p50"] - 500) <= 10 and abs(got["IRQ"]["p90"] - 900) <= 10
    assert got["OMN"]["n"] == 1 and got[None]["p50"] == 2.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_variables_within_five_percent(spark, scale):
    folder = data_folder(scale)
    raw = spark.read.parquet(f"{folder}/series_wide.parquet")
    exact = {
        (r[0], r[1]): r[2]
        for r in raw.groupBy("dataset", "country").agg(F.countDistinct("variable")).collect()
    }
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_variables(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert (got[key] == 0) if n == 0 else math.isclose(got[key], n, rel_tol=0.05, abs_tol=0)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    folder = data_folder("odd")
    chosen = (jobs.regional_series_latest, jobs.distinct_on_key, jobs.latest_record_per_key, jobs.unmatched_country_names)
    before = {job.__name__: sorted(map(tuple, job(spark, folder).collect()), key=repr) for job in chosen}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        for job in chosen:
            assert sorted(map(tuple, job(spark, folder).collect()), key=repr) == before[job.__name__]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _incidents(spark, rows):
    return spark.createDataFrame(rows, "country_code string, eventid long, iyear int, imonth int, iday int")


def test_monthly_trend_fills_quiet_months_and_flags_surges(spark):
    rows = [("OMN", 1, 2000, 0, 0), ("OMN", 1, 2000, 1, 5), ("OMN", 2, 2001, 1, 1), ("OMN", 3, 2001, 1, 9), ("OMN", 4, 2001, 2, 1), (None, 5, 2001, 3, 1)]
    found = analytics.incident_monthly_trend(_incidents(spark, rows)).orderBy("country_code", "month").collect()
    assert [tuple(r)[2:] for r in found[:1]] == [(1, None, None)]  # the rows without a code
    own = [(str(r["month"]), r["incidents"], r["previous_mean"], r["surge"]) for r in found[1:]]
    assert len(own) == 14 and own[0] == ("2000-01-01", 1, None, None) and own[11] == ("2000-12-01", 0, None, None)
    assert own[12] == ("2001-01-01", 2, 1 / 12, True) and own[13] == ("2001-02-01", 1, 2 / 12, False)


def test_conflicts_count_missing_as_a_value(spark):
    nan = float("nan")
    rows = [(1, "a", 0.0, None), (1, "A", -0.0, nan), (1, "A", 0.0, nan), (2, "x", 3.0, 1.0), (2, "x", None, 1.0), (3, "y", 1.0, 1.0), (4, "z", 2.0, 2.0), (4, "z", 2.0, 2.0)]
    found = analytics.report_conflicts(spark.createDataFrame(rows, "eventid long, name string, n double, m double"))
    assert sorted(map(tuple, found.collect())) == [(1, "name", 3, 2), (2, "n", 2, 2)]


def test_suggestions_use_plain_names_and_the_nearer_of_name_and_alias(spark):
    lookup = spark.createDataFrame(
        [(1, "Turkey", "TUR", "T\u00fcrkiye"), (2, "Qatar", "QAT", None), (3, "Oman", None, "Oman"), (None, None, None, "Nowhere")],
        "id int, name string, iso3 string, knoema_country_name string",
    )
    names = spark.createDataFrame([("TURKIYE",), (" Q\u00e1tar",), ("Omam",), ("Nowhere",), (None,), ("Omam",)], "name string")
    found = {r["name"]: tuple(r)[1:] for r in analytics.alias_suggestions(names, lookup).collect()}
    assert found["TURKIYE"] == ("Turkey", "TUR", 0) and found[" Q\u00e1tar"] == ("Qatar", "QAT", 0)
    assert found["Omam"] == ("Oman", None, 1) and len(found) == 4 and found["Nowhere"][2] > 2


def test_panel_takes_the_greatest_value_and_keeps_single_sources(spark):
    incidents = spark.createDataFrame([("OMN", "2001-02-03", 2.0), ("OMN", "2001-05-01", float("nan")), (None, "2001-05-01", 1.0)], "country_code string, eventdate string, nkill double")
    rankings = spark.createDataFrame([("OMN", 2001, 3.0), ("OMN", 2001, 4.0), ("QAT", 2002, float("nan"))], "country_code string, report_year int, gti_score double")
    total = ("Victims of intentional homicide", "Counts", "Total", "Total", "Total", "Total")
    crime = spark.createDataFrame(
        [("QAT", "2003-01-01", 0.0, *total), ("QAT", "2003-01-01", 9.0, *total[:5], "18-29")],
        "iso3_code string, year string, value double, indicator string, measurement string, dimension string, category string, sex string, age string",
    )
    rates = spark.createDataFrame([("OMN", "2001-01-01", analytics.HOMICIDE_RATE, 0.5)], "country_code string, year string, metric string, value double")
    found = analytics.country_year_panel(incidents, rankings, crime.withColumn("year", F.to_date("year")), rates.withColumn("year", F.to_date("year")))
    assert sorted(map(tuple, found.collect())) == [("OMN", 2001, 2, 2.0, 4.0, None, 0.5), ("QAT", 2003, 0, 0.0, None, 0.0, None)]
