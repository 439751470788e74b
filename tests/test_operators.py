"""Operators on small hand-made frames: joins, top-1, keys, checks, reshaping, filters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countrylake import operators as op
from countrylake.plans import views
from countrylake.sources.seed import default_seed, seed_countries

NAN = float("nan")
COUNTRIES = "id int, iso string, name string, nicename string, iso3 string, numcode smallint, phonecode int"


def countries(spark):
    rows = [
        (1, "OM", "OMAN", "Oman", "OMN", 512, 968),
        (2, "QA", "QATAR", "Qatar", "QAT", 634, 974),
        (3, "TZ", "TANZANIA", "Tanzania", "TZA", 834, 255),
        (4, "XK", "KOSOVO", "Kosovo", None, None, 383),
        (5, "EG", "EGYPT", "Egypt", "EGY", 818, 20),
    ]
    return seed_countries(spark.createDataFrame(rows, COUNTRIES))


def aliases(spark):
    rows = [
        ("Oman", "Oman"),
        ("Tanzania", "United Republic of Tanzania"),
        ("Tanganyika", "United Republic of Tanzania"),  # canonical name that is no country
        ("Egypt", "Egypt, Arab Rep."),
        ("Egypt", "Misr"),
        ("Egypt", "Egypt"),
        ("Kosovo", "Kosova"),
        ("Atlantis", "Atlantis"),  # orphan canonical name
    ]
    return spark.createDataFrame(rows, "canonical_name string, alias string")


def test_alias_full_join_keeps_both_sides(spark):
    rows = {(r["name"], r["alias"]) for r in op.alias_full_join(countries(spark), aliases(spark)).collect()}
    assert ("Qatar", None) in rows  # a country without alias
    assert (None, "Atlantis") in rows  # an alias without country
    lookup = {(r["name"], r["knoema_country_name"]) for r in op.country_lookup(countries(spark), aliases(spark)).collect()}
    assert ("Qatar", "Qatar") in lookup and (None, "Atlantis") in lookup


def test_code_by_alias_prefers_a_real_code_and_keeps_rows(spark):
    lookup = op.country_lookup(countries(spark), aliases(spark))
    feed = spark.createDataFrame(
        [("United Republic of Tanzania",), ("Nowhere",), (None,), ("Oman",), ("Oman",), ("Kosova",), ("Qatar",)],
        "country string",
    )
    coded = op.code_by_alias(feed, lookup, "country", matched_column="matched")
    got = [(r["country"], r["country_code"], r["matched"]) for r in coded.collect()]
    assert coded.count() == feed.count()
    assert ("United Republic of Tanzania", "TZA", True) in got
    assert ("Nowhere", None, False) in got and (None, None, False) in got
    assert ("Kosova", None, True) in got  # matched although the code is NULL
    assert ("Qatar", "QAT", True) in got  # an alias-less country matches its own name


def test_code_by_name_ignores_aliases(spark):
    lookup = op.country_lookup(countries(spark), aliases(spark))
    feed = spark.createDataFrame([("Egypt, Arab Rep.",), ("Egypt",), ("Egypt",)], "country string")
    coded = op.code_by_name(feed, lookup, "country")
    assert sorted((r[0], r[1]) for r in coded.collect()) == [("Egypt", "EGY"), ("Egypt", "EGY"), ("Egypt, Arab Rep.", None)]


def test_match_count_audit_counts_null_code_matches(spark):
    lookup = op.country_lookup(countries(spark), aliases(spark))
    feed = spark.createDataFrame([("Kosova",), ("Oman",), ("Nowhere",)], "country string")
    audit = op.match_count_audit({"t": op.code_by_alias(feed, lookup, "country", matched_column="_matched")})
    assert audit.collect()[0]["updated_rows"] == 2


def test_default_seed_codes_south_korea_correctly(spark):
    c, a = default_seed(spark)
    coded = op.code_by_alias(spark.createDataFrame([("South Korea",), ("UAE",)], "country string"),
                             op.country_lookup(c, a), "country")
    assert {r[0]: r[1] for r in coded.collect()} == {"South Korea": "KOR", "UAE": "ARE"}


def test_distinct_on_key_keeps_greatest_value_and_groups_null_keys(spark):
    df = spark.createDataFrame(
        [(None, "x", 3.0, "a"), (None, "x", 7.0, "b"), (None, "x", None, "c"), ("OMN", "x", None, "d")],
        "code string, var string, value double, note string",
    )
    got = {(r["code"], r["value"], r["note"]) for r in op.distinct_on_key(df, ["code", "var"]).collect()}
    assert got == {(None, 7.0, "b"), ("OMN", None, "d")}


def test_latest_record_per_key_by_instant_then_sequence(spark):
    df = spark.createDataFrame(
        [
            ("e1", "2022-01-01T00:00:00.000Z", 1, 1.0),
            ("e1", "2022-02-01T00:00:00.000Z", 2, 2.0),
            ("e1", "2022-02-01T00:00:00.000Z", 3, 3.0),
            ("e1", "2022-01-15T00:00:00.000Z", 9, 9.0),  # late but older
            ("e2", "2022-01-01T00:00:00.000Z", 4, 4.0),
            ("e2", "2022-01-01T00:00:00.000Z", 4, 4.0),  # exact copy
        ],
        "event string, updated string, seq long, mag double",
    )
    newest = [F.col("updated").try_cast("timestamp"), F.col("seq")]
    got = sorted((r["event"], r["seq"]) for r in op.latest_record_per_key(df, ["event"], newest).collect())
    assert got == [("e1", 3), ("e2", 4)]


def test_top_per_key_survives_a_hot_key(spark):
    hot = spark.range(0, 20000).select(F.lit("hot").alias("k"), F.col("id").cast("double").alias("v"))
    cold = spark.range(0, 10).select(F.col("id").cast("string").alias("k"), F.lit(1.0).alias("v"))
    got = {r["k"]: r["v"] for r in op.distinct_on_key(hot.unionByName(cold), ["k"], "v").collect()}
    assert got["hot"] == 19999.0 and len(got) == 11


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_surrogate_key_is_exactly_one_to_n(spark, partitions):
    rows = [("same",)] * 50 + [(f"r{i}",) for i in range(53)]
    df = spark.createDataFrame(rows, "v string").repartition(partitions)
    keyed = op.surrogate_key(df)
    ids = sorted(r["id"] for r in keyed.collect())
    assert ids == list(range(1, len(rows) + 1))
    ordered = op.surrogate_key(spark.createDataFrame([(i,) for i in (5, 3, 9, 1)], "v int"), order_by=["v"])
    assert [r["v"] for r in ordered.orderBy("id").collect()] == [1, 3, 5, 9]


def test_surrogate_key_on_empty_input(spark):
    assert op.surrogate_key(spark.createDataFrame([], "v string")).count() == 0


def test_key_constraint_check_reports_every_violation(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, None), (None, "c"), (3, "d"), (3, "e"), (3, "f")], "k long, r string"
    )
    got = {(r["check"], r["column"], r["value"], r["violations"]) for r in op.key_constraint_check(df, ["k"], ["r"]).collect()}
    assert got == {
        ("duplicate_key", "k", "1", 2), ("duplicate_key", "k", "3", 3),
        ("null_key", "k", None, 1), ("null_required", "r", None, 1),
    }
    with pytest.raises(op.ConstraintViolation):
        op.assert_constraints(df, ["k"], ["r"])
    op.assert_constraints(spark.createDataFrame([(1, "a")], "k long, r string"), ["k"], ["r"])


def test_missing_value_filters(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-0.0,), (NAN,), (None,)], "value double")
    assert sorted(r[0] for r in op.drop_missing_values(df).collect()) == [-0.0, 0.0, 1.0]
    small = spark.createDataFrame([(0.004,), (0.005,), (-0.005,), (NAN,), (None,), (1.005,)], "value double")
    assert sorted(r[0] for r in op.drop_null_or_zero(small).collect()) == [-0.01, 0.01, 1.01]


def test_allowlist_is_exact(spark):
    df = spark.createDataFrame([("Oman",), ("Oman ",), ("oman",), (None,), ("Qatar",)], "country string")
    assert [r[0] for r in op.allowlist_filter(df, {"country": ["Oman"]}).collect()] == ["Oman"]


def test_conform_schema_lenient_and_strict(spark):
    from countrylake.plans.datasets import RANKING_SCHEMA

    df = spark.createDataFrame(
        [("1", "Oman", "1.2", "0.1GTI"), ("+2", "Qatar", ".5", "-0.30"), ("3", "X", "1e3", "−0.2")],
        "gti_rank string, country string, gti_score string, changeinscore_yoy string",
    )
    got = [tuple(r) for r in op.conform_schema(df, RANKING_SCHEMA, strict=False).collect()]
    assert got == [(1, "Oman", 1.2, None), (2, "Qatar", 0.5, -0.3), (3, "X", None, None)]
    with pytest.raises(Exception, match="cannot convert"):
        op.conform_schema(df, RANKING_SCHEMA, strict=True).collect()


def test_ranking_text_table_rules(spark):
    text = "\n".join(["H1", "H2", "RANK COUNTRY SCORE CHANGE", "1 Oman 1.2 0.1GTI", "2 Saudi Arabia 1.1 0.0", "a b c d", "x"])
    pages = spark.createDataFrame([("f", 0, text)], "file_name string, page_no int, text string")
    four = [(r["line_no"], r["country"]) for r in op.ranking_text_table(pages).collect()]
    assert four == [(3, "Oman"), (5, "b")]
    multi = {r["country"] for r in op.ranking_text_table(pages, multi_word=True).collect()}
    assert multi == {"Oman", "Saudi Arabia", "b"}


def test_melt_series_keeps_missing_cells(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", NAN, 2.0)], "k string, d2000_01_01 double, d2001_01_01 double")
    out = op.melt_series(df, ["k"])
    assert out.count() == 4 and out.where(F.col("value").isNull()).count() == 1


def test_matrix_becomes_one_row_per_series_and_keeps_repeated_ones(spark):
    # Made-up export lines for the test, in no order: the second and third series are the same, with other values.
    lines = [
        ["2001-01-01", "2.0", "", "7"], ["Country", "Oman", "Qatar", "Qatar"], ["2000-01-01", "1.0", "5e-06"],
        ["Indicator", "Thefts", "Thefts", "Thefts"],
    ]
    rows = spark.createDataFrame([(1, "crime", x) for x in lines], "export_id long, dataset string, cells array<string>")
    found = op.matrix_to_series(rows, {"country": ["Country", "Location"], "variable": ["Indicator"]}).orderBy("series_no").collect()
    got = [(r["series_no"], r["country"], r["variable"], [(str(o["date"]), o["value"]) for o in r["observations"]]) for r in found]
    assert got == [
        (1, "Oman", "Thefts", [("2000-01-01", 1.0), ("2001-01-01", 2.0)]),
        (2, "Qatar", "Thefts", [("2000-01-01", 5e-06)]),
        (3, "Qatar", "Thefts", [("2001-01-01", 7.0)]),
    ]


def test_grid_crop_and_sheet_scan(spark):
    from countrylake.sources.sheets import sheet_grid_scan

    # Made-up spreadsheet payloads for the test.
    payloads = spark.createDataFrame(
        [
            (1, "Acronyms!A1:ZZ", '{"values": [[], ["", "Title"], ["", "Term"], ["", "ABC", "text", "", "TRUE"], ["", "X"]]}'),
            (2, "Project Assets!A1:ZZ", '{"range": "Project Assets!A1:ZZ"}'),
            (3, "Other!A1:ZZ", '{"values": []}'),
        ],
        "fetch_id long, range_name string, payload string",
    )
    grid = sheet_grid_scan(payloads)
    rows = {(r["fetch_id"], r["row_no"]): r["cells"] for r in grid.collect()}
    assert len(rows) == 5 and rows[(1, 1)] == [None] * 5 and rows[(1, 4)] == ["", "ABC", "text", "", "TRUE"]
    cropped = {r["row_no"]: r["cells"] for r in op.grid_crop(grid).collect()}
    assert cropped == {4: ["ABC", "text", "", "TRUE"], 5: ["X", None, None, None]}


def test_regional_indicators_latest_counts_missing_years(spark):
    rows = spark.createDataFrame(
        [
            ("m", "Oman", dt.date(2019, 1, 1), 1.0, "OMN"),
            ("m", "Qatar", dt.date(2020, 1, 1), NAN, "QAT"),
            ("m", "Qatar", None, 5.0, "QAT"),
        ],
        "metric string, country string, year date, value double, country_code string",
    )
    got = [tuple(r) for r in views.regional_indicators_latest(rows, metrics=["m"]).collect()]
    assert got == [("Qatar", "QAT", dt.date(2020, 1, 1), "m", 0.0)]


def test_regional_series_latest_skips_missing_newest(spark):
    rows = spark.createDataFrame(
        [
            ("burglary", "Oman", "Burglary count", dt.date(2019, 1, 1), 4.4, "OMN"),
            ("burglary", "Oman", "Burglary count", dt.date(2020, 1, 1), None, "OMN"),
            ("burglary", "Oman", "Burglary count", dt.date(2018, 1, 1), 2.5, "OMN"),
        ],
        "dataset string, country string, variable string, date date, value double, country_code string",
    )
    latest = [tuple(r) for r in views.regional_series_latest(rows).collect()]
    assert latest == [("burglary", "OMN", "Oman", "Burglary count", dt.date(2019, 1, 1), 4.0)]
    history = {tuple(r) for r in views.regional_series_history(rows).collect()}
    assert set(latest) <= history and ("burglary", "OMN", "Oman", "Burglary count", dt.date(2018, 1, 1), 3.0) in history


@pytest.mark.parametrize("match", ["alias", "name"])
def test_seed_code_table_equals_the_reduced_lookup(spark, match):
    from countrylake.operators.resolve import code_table

    c, a = countries(spark), aliases(spark)
    a = a.unionByName(spark.createDataFrame([("Oman", "Oman"), ("Qatar", "Katar")], "canonical_name string, alias string"))
    direct = {tuple(r) for r in op.seed_code_table(c, a, match).collect()}
    reduced = {tuple(r) for r in code_table(op.country_lookup(c, a), match).collect()}
    assert direct == reduced and direct
