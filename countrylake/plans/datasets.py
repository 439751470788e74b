"""The warehouse datasets: each raw feed turned into its loaded table(s).

Every function maps raw DataFrames to the table a loader writes.  They are lazy:
nothing runs until the table is written or read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countrylake.functions.dates import date_from_parts, normalize_timestamp, year_to_date
from countrylake.functions.text import strip_token
from countrylake.operators.columns import (
    conform_schema,
    drop_by_name,
    drop_by_position,
    nan_to_null_columns,
    normalize_schema,
    rename_columns,
)
from countrylake.operators.reshape import grid_crop, melt_series, ranking_text_table
from countrylake.operators.resolve import country_lookup
from countrylake.sources.indicators import latest_observations
from countrylake.sources.seed import seed_aliases, seed_countries
from countrylake.sources.series import DEFAULT_DIMENSIONS, period_date, wide_series_scan
from countrylake.sources.sheets import sheet_grid_scan

# Incident export columns dropped by position: the event id, approximate date and resolution.
INCIDENT_DROPPED_POSITIONS = (0, 4, 6)
# Incident columns dropped once the event date is derived.
INCIDENT_DROPPED_COLUMNS = (
    "iyear", "imonth", "iday", "extended", "alternative", "compclaim", "attacktype2",
    "attacktype3", "targtype2", "targsubtype2", "natlty2", "targtype3", "targsubtype3",
    "natlty3", "guncertain2", "guncertain3", "claimmode3", "nperps", "nperpcap", "claimed",
    "claimmode", "claim2", "claim3", "claimmode2",
)

RANKING_SCHEMA = T.StructType(
    [
        T.StructField("gti_rank", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("gti_score", T.DoubleType()),
        T.StructField("changeinscore_yoy", T.DoubleType()),
    ]
)

# Columns of the loaded seismic and crime tables.
QUAKE_COLUMNS = (
    "datetime", "latitude", "longitude", "depth", "mag", "magtype", "nst", "gap", "dmin", "rms", "net", "event_code", "updated",
    "place", "type", "horizontalerror", "deptherror", "magerror", "magnst", "status", "locationsource", "magsource",
)
CRIME_COLUMNS = (
    "dataset", "iso3_code", "country", "region", "subregion", "indicator", "dimension", "category", "sex", "age", "year",
    "measurement", "value", "source",
)

CRIME_DATASETS = ("homicide", "violent_crime", "corruption")
SERIES_DATASETS = ("burglary", "crime", "homicide")

ACRONYMS_RANGE = "Acronyms!A1:ZZ"
ACRONYMS_COLUMNS = ("term", "overview", "description", "selected", "notes")
PROJECT_ASSETS_RANGE = "Project Assets!A1:ZZ"
PROJECT_ASSETS_COLUMNS = ("master_asset_list", "scope", "hotel", "notes")


def lookup_from_seed(countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """The country lookup built from the raw seed lists."""
    return country_lookup(seed_countries(countries), seed_aliases(aliases))


def earthquake_dataset(quakes: DataFrame) -> DataFrame:
    """The seismic export without its first column, ``datetime`` as UTC wall-clock time."""
    df = normalize_schema(drop_by_position(quakes, [0]))
    return df.select(*[normalize_timestamp("datetime").alias(c) if c == "datetime" else F.col(c) for c in df.columns])


def incident_dataset(
    incidents: DataFrame,
    drop_positions: Sequence[int] = INCIDENT_DROPPED_POSITIONS,
    drop_columns: Sequence[str] = INCIDENT_DROPPED_COLUMNS,
) -> DataFrame:
    """The incident export cleaned for loading.

    Three columns go by position, names fold to lower case, NaN in floating
    columns becomes NULL, ``eventdate`` is derived from year, month and day (0 meaning
    unknown) and 24 columns, the date parts among them, are dropped.
    """
    df = nan_to_null_columns(normalize_schema(drop_by_position(incidents, drop_positions)))
    df = df.withColumn("eventdate", date_from_parts("iyear", "imonth", "iday"))
    return drop_by_name(df, drop_columns)


def crime_stats_dataset(crime: DataFrame) -> DataFrame:
    """The stacked crime-statistics workbooks with ``year`` made 1 January of the year."""
    df = normalize_schema(crime)
    return df.select(*[year_to_date("year").alias(c) if c == "year" else F.col(c) for c in df.columns])


def split_by(df: DataFrame, column: str, values: Sequence[str]) -> dict[str, DataFrame]:
    """One frame per value of ``column``: the tables a stacked export is loaded into."""
    return {v: df.where(F.col(column) == v) for v in values}


def ranking_dataset(pages: DataFrame, pages_per_file: Mapping[str, Sequence[int]] | None = None) -> DataFrame:
    """Ranking tables (rank, country, score, change) from report page text.

    Four-token lines after the three heading lines are kept; ``GTI`` is removed from
    the change; numbers must be plain ASCII (optional sign, digits, dot) and lines
    that do not convert are dropped.  ``pages_per_file`` restricts the pages read.
    """
    if pages_per_file:
        cond = F.lit(False)
        for name, nos in pages_per_file.items():
            cond = cond | ((F.col("file_name") == name) & F.col("page_no").isin(list(nos)))
        pages = pages.where(cond)
    lines = ranking_text_table(pages, keep=("file_name", "report_year", "page_no"))
    lines = rename_columns(
        lines.withColumn("change", strip_token("change", "GTI")),
        {"rank": "gti_rank", "score": "gti_score", "change": "changeinscore_yoy"},
    )
    typed = conform_schema(lines, RANKING_SCHEMA, by="name", strict=False, keep=("file_name", "report_year"))
    return typed.where(
        F.col("gti_rank").isNotNull() & F.col("gti_score").isNotNull() & F.col("changeinscore_yoy").isNotNull()
    )


def indicator_year(date_text) -> F.Column:
    """1 January of an observation date that is exactly four digits, else NULL."""
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    return F.when(c.rlike(r"^[0-9]{4}$"), F.make_date(c.cast("int"), F.lit(1), F.lit(1)))


def indicator_dataset(
    payloads: DataFrame,
    keep_page: bool = False,
    countries: Sequence[str] | None = None,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """One long table of metric, country, year and value from landed API pages.

    Only each page's latest fetch counts; payloads without observations give no
    rows.  ``keep_page`` adds ``indicator_id`` and ``page`` in front.  Where ``countries`` or
    ``metrics`` are given, other rows are left out before anything is shuffled.
    """
    keep = ("indicator_id", "page") if keep_page else ()
    rows = latest_observations(payloads, countries, metrics)
    return rows.select(*keep, "metric", "country", indicator_year("date").alias("year"), "value")


def series_dataset(series: DataFrame, dimensions: Sequence[str] = DEFAULT_DIMENSIONS) -> DataFrame:
    """Series exports as long rows: the dimensions, the period's date and the value.

    Every cell gives a row, missing ones included.
    """
    wide = wide_series_scan(series, dimensions)
    long = melt_series(wide, list(dimensions), var_name="period", value_name="value")
    return long.select(*dimensions, period_date("period").alias("date"), "value")


def series_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """The three series tables, each with its source's own column names."""
    by = split_by(rows, "dataset", SERIES_DATASETS)
    rest = [c for c in rows.columns if c not in ("dataset", "country", "variable", "measure", "frequency", "date", "value")]
    return {
        "burglary": by["burglary"].select(
            F.col("country").alias("location"), "variable", "frequency", "date", "value", *rest
        ),
        "homicide": by["homicide"].select(
            "country", F.col("variable").alias("indicator"), "frequency", "date", "value", *rest
        ),
        "crime": by["crime"].select(
            "country", F.col("variable").alias("indicator"), "measure", "frequency", "date", "value", *rest
        ),
    }


def sheet_dataset(
    payloads: DataFrame, range_name: str, banner_rows: int, columns: Sequence[str]
) -> DataFrame:
    """A text table from one spreadsheet tab of each fetch.

    Rows after the banner give one row each, empty rows included; the columns are the
    cells after the margin, NULL where a row is short.
    """
    grid = sheet_grid_scan(payloads.where(F.col("range_name") == range_name))
    cropped = grid_crop(grid, banner_rows)
    return cropped.select(*[F.get(F.col("cells"), i).alias(c) for i, c in enumerate(columns)])


def acronyms_dataset(payloads: DataFrame) -> DataFrame:
    """The acronyms tab: three banner rows, five text columns."""
    return sheet_dataset(payloads, ACRONYMS_RANGE, 3, ACRONYMS_COLUMNS)


def project_assets_dataset(payloads: DataFrame) -> DataFrame:
    """The project assets tab: one banner row, four text columns."""
    return sheet_dataset(payloads, PROJECT_ASSETS_RANGE, 1, PROJECT_ASSETS_COLUMNS)
