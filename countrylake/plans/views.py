"""The regional views: what the warehouse publishes for the Gulf states.

Each view is a function of coded tables with its country and indicator lists as
parameters.  Filters come first, so they reach the Parquet scans, and the only
shuffles are the small per-key aggregations of the series views and the latest-year
aggregate of the indicator view.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countrylake.functions.numbers import nan_to_null, nan_to_zero, round_half_away
from countrylake.operators.columns import select_rename
from countrylake.operators.filters import allowlist_filter, drop_missing_values, drop_null_or_zero
from countrylake.operators.records import join_latest_period, latest_period_per_group, top_per_key
from countrylake.plans.regions import GULF_STATES, INDICATOR_METRICS, SERIES_VARIABLES

# The published incident columns, in order; pairs rename a coded column.
INCIDENT_COLUMNS = (
    ("country_txt", "country"),
    "eventdate",
    ("region_txt", "region"),
    "provstate",
    "city",
    "latitude",
    "longitude",
    "location",
    "summary",
    ("attacktype1_txt", "attack_type_1"),
    ("attacktype2_txt", "attack_type_2"),
    ("targtype1_txt", "target_type"),
    ("targsubtype1_txt", "target_subtype_1"),
    ("targsubtype2_txt", "target_subtype_2"),
    "corp1",
    "target1",
    ("natlty1_txt", "nationality"),
    "corp2",
    "target2",
    "gname",
    "motive",
    ("weaptype1_txt", "weapon_type"),
    ("weapdetail", "weapon_detail"),
    ("nkill", "number_killed"),
    ("nwound", "number_wounded"),
    "propcomment",
    "addnotes",
    "scite1",
    "scite2",
    "scite3",
    "dbsource",
)

SERIES_KEY = ("table_name", "country_code", "country", "variable", "date")


def incident_columns(df: DataFrame) -> DataFrame:
    """The incident table projected to the published columns, coded names made readable."""
    return select_rename(df, INCIDENT_COLUMNS)


def _regional_series(
    series: DataFrame,
    countries: Sequence[str],
    variables: Mapping[str, Sequence[str]],
    tag_column: str,
) -> DataFrame:
    """Coded long series rows of the region and listed variables, non-missing, rounded."""
    chosen = F.lit(False)
    for tag, names in variables.items():
        chosen = chosen | ((F.col(tag_column) == tag) & F.col("variable").isin(list(names)))
    kept = drop_missing_values(allowlist_filter(series, {"country": countries}).where(chosen))
    return kept.select(
        F.col(tag_column).alias("table_name"),
        "country_code",
        "country",
        "variable",
        "date",
        round_half_away("value", 0).alias("value"),
    )


def regional_series_history(
    series: DataFrame,
    countries: Sequence[str] = GULF_STATES,
    variables: Mapping[str, Sequence[str]] = SERIES_VARIABLES,
    tag_column: str = "dataset",
) -> DataFrame:
    """One row per source, code, country, variable and date: the greatest rounded value.

    ``series`` holds the three sources' coded long rows, told apart by
    ``tag_column``.  NULL codes form their own group.
    """
    rows = _regional_series(series, countries, variables, tag_column)
    return rows.groupBy(*SERIES_KEY).agg(F.max("value").alias("value"))


def regional_series_latest(
    series: DataFrame,
    countries: Sequence[str] = GULF_STATES,
    variables: Mapping[str, Sequence[str]] = SERIES_VARIABLES,
    tag_column: str = "dataset",
) -> DataFrame:
    """The newest non-missing value of each source, code, country and variable.

    Ties on the date go to the greatest value, so every row is also a row of
    ``regional_series_history``.
    """
    rows = _regional_series(series, countries, variables, tag_column)
    return top_per_key(rows, SERIES_KEY[:-1], [F.col("date"), F.col("value")])


def regional_incidents(incidents: DataFrame, countries: Sequence[str] = GULF_STATES) -> DataFrame:
    """Coded incidents in the region with the 32 published columns."""
    kept = allowlist_filter(incidents, {"country_txt": countries})
    out = select_rename(kept, INCIDENT_COLUMNS[:1] + ("country_code",) + INCIDENT_COLUMNS[1:])
    return out.withColumn("number_killed", nan_to_null("number_killed")).withColumn(
        "number_wounded", nan_to_null("number_wounded")
    )


def regional_crime_stats(
    crime: DataFrame, countries: Sequence[str] = GULF_STATES, tag_column: str = "dataset"
) -> DataFrame:
    """Crime statistics of the region, tagged by workbook and rounded to whole numbers.

    Missing values and repeated rows stay.
    """
    kept = allowlist_filter(crime, {"country": countries})
    return kept.select(
        F.col(tag_column).alias("table_name"),
        "iso3_code",
        "country",
        "indicator",
        "dimension",
        "category",
        "sex",
        "year",
        "measurement",
        round_half_away("value", 0).alias("value"),
    )


def _regional_indicator_rows(
    indicators: DataFrame, countries: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    return allowlist_filter(indicators, {"country": countries, "metric": metrics})


def regional_indicators(
    indicators: DataFrame, countries: Sequence[str] = GULF_STATES, metrics: Sequence[str] = INDICATOR_METRICS
) -> DataFrame:
    """Coded indicator rows of the region, rounded to two places, missing and zero dropped."""
    kept = drop_null_or_zero(_regional_indicator_rows(indicators, countries, metrics), "value", 2)
    return kept.select("country_code", "country", "metric", "year", "value")


def regional_indicators_latest(
    indicators: DataFrame, countries: Sequence[str] = GULF_STATES, metrics: Sequence[str] = INDICATOR_METRICS
) -> DataFrame:
    """Every regional row in its metric's latest year across the region, missing as zero.

    The latest year counts rows whose value is missing.  The per-metric table is as
    small as the metric list and is broadcast back onto the rows.
    """
    kept = _regional_indicator_rows(indicators, countries, metrics)
    latest = latest_period_per_group(kept, "metric", "year")
    rows = join_latest_period(kept, latest, "metric", "year", max_groups=len(metrics))
    return rows.select(
        "country",
        "country_code",
        "year",
        "metric",
        F.coalesce(nan_to_zero("value"), F.lit(0.0)).alias("value"),
    )
