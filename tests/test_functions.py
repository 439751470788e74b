"""Column functions on small hand-made inputs, odd values included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countrylake.functions import (
    date_from_parts,
    nan_to_null,
    nan_to_zero,
    normalize_timestamp,
    parse_date,
    round_half_away,
    strip_token,
    title_case,
    whitespace_tokens,
    year_to_date,
)

NAN = float("nan")


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_title_case_breaks_on_every_non_alphanumeric(spark):
    names = ["GUINEA-BISSAU", "COTE D'IVOIRE", "VIRGIN ISLANDS, U.S.", "LAO PEOPLE'S", "korea, republic of", "", None]
    got = [r[0] for r in one_column(spark, names, "n string").select(title_case("n")).collect()]
    assert got == [
        "Guinea-Bissau", "Cote D'Ivoire", "Virgin Islands, U.S.", "Lao People'S", "Korea, Republic Of", "", None,
    ]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ éÉ-',.0129", max_size=12), min_size=1, max_size=8))
def test_title_case_is_idempotent_and_case_blind(spark, names):
    df = one_column(spark, names, "n string")
    rows = df.select(
        title_case("n").alias("once"),
        title_case(title_case("n")).alias("twice"),
        title_case(df["n"].substr(1, 1000)).alias("same"),
    ).collect()
    upper = one_column(spark, [n.upper() for n in names], "n string").select(title_case("n")).collect()
    for r, u in zip(rows, upper):
        assert r["once"] == r["twice"] == u[0]


def test_round_half_away_on_exact_decimals(spark):
    df = one_column(spark, [2.5, -2.5, 1.005, 0.004, 0.005, -0.005, None, NAN, 1e300], "v double")
    got = df.select(round_half_away("v", 0).alias("r0"), round_half_away("v", 2).alias("r2")).collect()
    assert [r["r0"] for r in got[:3]] == [3.0, -3.0, 1.0]
    assert [r["r2"] for r in got[:6]] == [2.5, -2.5, 1.01, 0.0, 0.01, -0.01]
    assert got[6]["r0"] is None and math.isnan(got[7]["r2"]) and got[8]["r0"] == 1e300


def test_nan_rules(spark):
    df = one_column(spark, [1.0, 0.0, NAN, None], "v double")
    got = df.select(nan_to_null("v").alias("a"), nan_to_zero("v").alias("b")).collect()
    assert [r["a"] for r in got] == [1.0, 0.0, None, None]
    assert [r["b"] for r in got] == [1.0, 0.0, 0.0, None]


def test_strip_token_is_case_sensitive(spark):
    df = one_column(spark, ["0.1GTI", "GTI-0.2", "0.3gti", "GTIGTI", None], "c string")
    assert [r[0] for r in df.select(strip_token("c")).collect()] == ["0.1", "-0.2", "0.3gti", "", None]


def test_whitespace_tokens_split_on_unicode_space(spark):
    lines = ["  7  Oman 1.25\t-0.10GTI ", "", "   ", "a b"]
    got = [r[0] for r in one_column(spark, lines, "l string").select(whitespace_tokens("l")).collect()]
    assert got == [["7", "Oman", "1.25", "-0.10GTI"], [], [], ["a", "b"]]


def test_year_to_date_strict_and_lenient(spark):
    df = one_column(spark, ["2019", "1970", None], "y string")
    assert [r[0] for r in df.select(year_to_date("y")).collect()] == [dt.date(2019, 1, 1), dt.date(1970, 1, 1), None]
    bad = one_column(spark, ["2019Q1"], "y string")
    assert bad.select(year_to_date("y", strict=False)).first()[0] is None
    with pytest.raises(Exception, match="cannot convert"):
        bad.select(year_to_date("y")).collect()
    ints = one_column(spark, [2003, None], "y bigint")
    assert [r[0] for r in ints.select(year_to_date("y")).collect()] == [dt.date(2003, 1, 1), None]


def test_parse_date_reads_the_calendar_date(spark):
    df = one_column(spark, ["2023-02-21T23:59:59.000Z", "2022-01-02", None], "u string")
    assert [r[0] for r in df.select(parse_date("u")).collect()] == [dt.date(2023, 2, 21), dt.date(2022, 1, 2), None]
    bad = one_column(spark, ["21/02/2023", "2023-02-30"], "u string")
    assert [r[0] for r in bad.select(parse_date("u", strict=False)).collect()] == [None, None]
    with pytest.raises(Exception, match="ISO date"):
        bad.select(parse_date("u")).collect()


def test_date_from_parts_with_unknown_month_and_day(spark):
    df = spark.createDataFrame([(1970, 0, 0), (1970, 7, 0), (1970, None, 2), (2020, 2, 29)], "y long, m long, d long")
    got = [r[0] for r in df.select(date_from_parts("y", "m", "d")).collect()]
    assert got == [dt.date(1970, 1, 1), dt.date(1970, 7, 1), None, dt.date(2020, 2, 29)]
    bad = spark.createDataFrame([(1970, 13, 1)], "y long, m long, d long")
    with pytest.raises(Exception):
        bad.select(date_from_parts("y", "m", "d")).collect()


def test_normalize_timestamp_applies_offsets_in_any_session_zone(spark):
    texts = ["2023-02-21 10:00:00+03:00", "2023-02-21T10:00:00Z", "2022-01-02T06:54:56.123-05:30"]
    want = [dt.datetime(2023, 2, 21, 7), dt.datetime(2023, 2, 21, 10), dt.datetime(2022, 1, 2, 12, 24, 56, 123000)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = one_column(spark, texts, "t string").select(normalize_timestamp("t").alias("ts"))
            assert df.schema["ts"].dataType.simpleString() == "timestamp_ntz"
            assert [r[0] for r in df.collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    with pytest.raises(Exception, match="timestamp"):
        one_column(spark, ["yesterday"], "t string").select(normalize_timestamp("t")).collect()
