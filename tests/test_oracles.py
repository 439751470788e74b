"""Every job with a DuckDB statement of its result returns exactly those rows."""

from __future__ import annotations

import pytest
from folders import data_folder
from pyspark.sql import functions as F
from rowsets import assert_same_rows

from countrylake import jobs
from countrylake.oracles import ORACLES, SITE_EXPOSURE_SQL
from countrylake.plans.places import near, site_exposure

JOBS = {
    "seed_dimension": jobs.seed_dimension,
    "title_case": jobs.title_case_names,
    "country_lookup": jobs.country_lookup,
    "alias_full_join": jobs.alias_full_join,
    "allowlist_filter": jobs.allowlist_filter,
    "drop_missing_values": jobs.drop_missing_values,
    "drop_null_or_zero": jobs.drop_null_or_zero,
    "melt_series": jobs.melt_series,
    "ranking_text_table": jobs.ranking_text_table,
    "conform_schema": jobs.conform_ranking_lines,
    "strip_token": jobs.strip_change_token,
    "whitespace_tokens": jobs.page_line_tokens,
    "year_to_date": jobs.crime_year_dates,
    "parse_date": jobs.quake_update_dates,
    "date_from_parts": jobs.incident_event_dates,
    "round_half_away": jobs.crime_values_rounded,
    "nan_to_null": jobs.casualties_nan_to_null,
    "nan_to_zero": jobs.casualties_nan_to_zero,
    "normalize_timestamp": jobs.quake_event_times,
    "latest_period_per_group": jobs.latest_period_per_group,
    "join_latest_period": jobs.join_latest_period,
    "distinct_on_key": jobs.distinct_on_key,
    "key_constraint_check": jobs.key_constraint_check,
    "latest_record_per_key": jobs.latest_record_per_key,
    "multi_key_sort": jobs.multi_key_sort,
    "tagged_union": jobs.tagged_union,
    "select_rename": jobs.select_rename,
    "grid_crop": jobs.grid_crop,
    "code_by_alias": jobs.code_by_alias,
    "code_by_name": jobs.code_by_name,
    "match_count_audit": jobs.match_count_audit,
    "unmatched_country_names": jobs.unmatched_country_names,
    "indicator_fetch": jobs.indicator_fetch,
    "indicator_json_flatten": jobs.indicator_json_flatten,
    "wide_series_scan": jobs.wide_series_scan,
    "sheet_grid_scan": jobs.sheet_grid_scan,
    "earthquake_dataset": jobs.earthquake_dataset,
    "crime_stats_dataset": jobs.crime_stats_dataset,
    "incident_dataset": jobs.incident_dataset,
    "ranking_dataset": jobs.ranking_dataset,
    "indicator_dataset": jobs.indicator_dataset,
    "series_dataset": jobs.series_dataset,
    "acronyms_dataset": jobs.acronyms_dataset,
    "project_assets_dataset": jobs.project_assets_dataset,
    "regional_series_history": jobs.regional_series_history,
    "regional_series_latest": jobs.regional_series_latest,
    "regional_incidents": jobs.regional_incidents,
    "regional_crime_stats": jobs.regional_crime_stats,
    "regional_indicators": jobs.regional_indicators,
    "regional_indicators_latest": jobs.regional_indicators_latest,
    "incident_country_year_summary": jobs.incident_country_year_summary,
    "earthquake_country_summary": jobs.earthquake_country_summary,
    "regional_scorecard": jobs.regional_scorecard,
    "quake_stream_ingest": jobs.quake_stream_ingest,
    "payload_stream_flatten": jobs.payload_stream_flatten,
}

ORDERED = {"multi_key_sort"}


def test_every_oracle_has_a_job():
    assert set(ORACLES) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, name, scale):
    folder = data_folder(scale)
    assert_same_rows(JOBS[name](spark, folder), folder, ORACLES[name], ordered=name in ORDERED)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_site_exposure_matches_all_pairs(spark, scale):
    folder = data_folder(scale)
    found = jobs.site_exposure(spark, folder).withColumn("nearest_km", F.round("nearest_km", 6))
    assert_same_rows(found, folder, SITE_EXPOSURE_SQL)


def test_places_near_poles_and_the_180th_meridian(spark):
    sites = spark.createDataFrame([(0.0, 179.9), (89.95, 10.0), (float("nan"), 1.0), (91.0, 0.0)], "latitude double, longitude double")
    events = spark.createDataFrame([(0.0, -179.9, 5.0), (89.95, -170.0, float("nan")), (0.0, 178.0, 9.0)], "latitude double, longitude double, mag double")
    incidents = spark.createDataFrame([(1, 0.0, -179.95), (1, 0.0, 179.95), (2, 0.0, 179.9)], "eventid long, latitude double, longitude double")
    rows = {r["latitude"]: tuple(r)[2:] for r in site_exposure(sites, events, incidents).collect()}
    assert rows[0.0][:2] == (1, 5.0) and rows[0.0][3] == 2 and 22 < rows[0.0][2] < 23
    assert rows[89.95][:2] == (1, None) and rows[89.95][3] == 0 and len(rows) == 2


def test_cubes_around_sites_are_not_broadcast(spark):
    sites = spark.range(5).selectExpr("id + 0D AS latitude", "id + 1D AS longitude")
    pairs = near(sites, sites, 100)
    assert pairs.count() == 5
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
